"""Shards that each hold the mixture of the whole corpus.

Rows are shuffled by a seeded hash within their source and ranked; the rank
divided by the source's size is a fraction between 0 and 1. In the order of
these fractions the sources alternate in proportion to their sizes, so any run
of rows has the mixture of the whole. Cutting that order into equal runs makes
the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import table, unit_hash
from tally.llm.ranks import spread_rank

SEED = 17


def interleave(docs: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot``, the row's place in it.

    The numbers of rows of two shards differ by one at most. Rows without a
    source are a source of their own. Rows that are equal in doc_id and text
    take the places that are theirs in any order. Columns named shard or slot
    are replaced."""
    docs = docs.drop("shard", "slot").withColumns({"_text": F.xxhash64("text"), "_place": unit_hash(seed, F.col("doc_id"), F.col("text"))})
    ties = [F.col("doc_id"), F.col("_text")]
    docs = spread_rank(docs, ["source"], "_place", ties, "_rank", "_of")
    # Each source starts at a point of its own, else all small ones would meet in the middle.
    docs = docs.withColumn("_place", (F.col("_rank") + unit_hash(seed, F.col("source"))) / F.col("_of")).drop("_rank", "_of")
    docs = spread_rank(docs, [], "_place", [F.xxhash64("source"), *ties], "_rank", "_of")
    shard = F.floor(F.col("_rank") * shards / F.col("_of"))
    first = F.ceil(F.col("shard") * F.col("_of") / shards)
    docs = docs.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_rank") - first)
    return docs.drop("_text", "_place", "_rank", "_of")


def document_shards(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with what identifies its content."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "source")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    placed = interleave(docs.withColumns({"size": size, "text_crc32": F.crc32(F.coalesce("text", F.lit("")))}), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
