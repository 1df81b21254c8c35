"""From a table of raw documents to training shards.

Documents of poor quality go, one of each group of near-duplicates stays,
documents that hold benchmark questions go, the sources are mixed to their
target weights, and the result is dealt into shards that each hold the mixture
of the whole. Every stage is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm import quality_classifier
from tally.llm.common import table
from tally.llm.decontamination import drop_contaminated
from tally.llm.mixing import mix, repeat_documents
from tally.llm.near_duplicates import drop_near_duplicates
from tally.llm.sharding import interleave
from tally.session import new_run_dir

SHARDS = 8


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    model = quality_classifier.train(docs, table(spark, base_dir, "labels"))
    judged = quality_classifier.score_quality(docs.withColumnsRenamed({"score": "_score", "predicted": "_predicted"}), *model)
    return judged.filter("predicted = 1").drop("score", "predicted").withColumnsRenamed({"_score": "score", "_predicted": "predicted"}).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def leave_out_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out the documents that hold benchmark questions."""
    return drop_contaminated(docs, table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share."""
    return repeat_documents(docs, mix(docs))


def deal_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the shard and the slot of every document."""
    return interleave(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", leave_out_benchmark),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = table(spark, base_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
