"""Language identification with a byte convolutional network.

The network reads fixed-length windows of UTF-8 bytes through filters of
several widths, max-pools them and ends in a softmax over the languages. A
text's language is that with the highest probability on average over all of
its windows, so a foreign passage does not decide a long text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_cnn import ByteConvNet, softmax, train_on
from tally.llm.common import class_sample, table

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 600


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[ByteConvNet, list[str]]:
    """Fit the network on ``labelled`` (doc_id, text, lang).

    It learns from about ``texts_per_language`` texts of each language and a
    few windows of each text; rows without a text or a language are left out.
    Without any labelled row the list of languages is empty."""
    known = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    return train_on(class_sample(known, "lang", "doc_id", texts_per_language), "text", "lang")


def identify(docs: DataFrame, net: ByteConvNet, languages: list[str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its mean probability over the windows.

    A text that is null or has no letter is ``und`` with score 0."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not languages:
            return pa.array([{"lang": UNDETERMINED, "score": 0.0}] * len(texts), pa.struct({"lang": pa.string(), "score": pa.float64()}))
        chances = net.mean_over_chunks(texts, softmax)
        best = chances.argmax(axis=1)
        score = np.clip(chances[np.arange(len(best)), best], 0, 1)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.drop("lang_pred", "score").withColumn("_found", predict(F.col(text)))
    return found.withColumns({
        "lang_pred": F.when(has_letter, F.col("_found.lang")).otherwise(UNDETERMINED),
        "score": F.when(has_letter, F.col("_found.score")).otherwise(0.0),
    }).drop("_found")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, chosen by a hash of their id, is held out of
    the training to measure the accuracy on."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    net, languages = train(docs.filter(~F.col("held_out")))
    return identify(docs, net, languages).select("doc_id", "held_out", "lang_pred", "score")
