"""Text quality from a byte-level convolutional network.

Learned filters run over overlapping chunks that cover the whole document;
each is max-pooled per chunk, and the mean of the chunks' scores becomes one
probability. Labelled documents are the only teacher.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_cnn import ByteConvNet, softmax, train_on
from tally.llm.common import class_sample, table

TEXTS_PER_CLASS = 1000


def score_of_empty(docs: DataFrame, known: DataFrame) -> float:
    """How likely a text without a single character is good.

    It is the share of good ones among all labelled empty texts, with the share
    among all labels counted as one text more; 1 without any labels."""
    share = known.agg(F.avg("quality")).first()[0]
    if share is None:
        return 1.0
    empty = docs.filter("text IS NULL OR text = ''").select("doc_id").join(known, "doc_id")
    good, rows = empty.agg(F.coalesce(F.sum("quality"), F.lit(0)), F.count(F.lit(1))).first()
    return (good + share) / (rows + 1)


def train(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> tuple[ByteConvNet, list[int], float]:
    """Fit the network on the texts of ``labels`` (doc_id, quality 0 or 1).

    It learns from about ``texts_per_class`` documents of each class. Rows
    without a label are left out. The labels seen are returned too: with fewer
    than two of them there is nothing to tell apart. An empty text shows the
    network nothing, so its score is returned on its own."""
    known = labels.filter("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    sample = class_sample(known, "quality", "doc_id", texts_per_class)
    net, seen = train_on(docs.select("doc_id", "text").filter("text != ''").join(F.broadcast(sample), "doc_id"), "text", "quality")
    return net, seen, score_of_empty(docs, known)


def score_quality(docs: DataFrame, net: ByteConvNet, seen: list[int], of_empty: float, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``.

    A null or empty text scores ``of_empty``. A network that has seen only one label
    gives that label's value to every other text."""

    @F.arrow_udf("double")
    def good(texts: pa.Array) -> pa.Array:
        if len(seen) < 2:
            return pa.array(np.full(len(texts), float(seen[0]) if seen else 1.0))
        return pa.array(softmax(net.mean_over_chunks(texts, lambda logits: logits))[:, 1])

    blank = F.coalesce(F.length(text), F.lit(0)) == 0
    scored = docs.drop("score", "predicted").withColumn("_good", good(F.col(text)))
    scored = scored.withColumn("score", F.when(blank, of_empty).otherwise(F.col("_good"))).drop("_good")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labels to learn from; a third, chosen by a hash of the id, is held out."""
    return table(spark, base_dir, "labels").filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    model = train(docs, training_labels(spark, base_dir))
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    return score_quality(docs, *model).select("doc_id", held_out, "score", "predicted")
