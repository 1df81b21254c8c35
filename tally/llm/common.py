"""What the corpus operators share: tables, words and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are separated by the ASCII white-space characters and nothing else.
WORD = r"[^\x20\x09-\x0D]+"

# Above so many rows a side of a join is shuffled and not broadcast.
BROADCAST_ROWS = 200_000


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def small_side(df: DataFrame) -> DataFrame:
    """Broadcast a computed join side of narrow rows if a count proves it small."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def unit_hash(seed: int, *values: Column) -> Column:
    """A reproducible pseudo-random number in [0, 1) from the values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / F.lit(float(1 << 53))


def class_sample(rows: DataFrame, label: str, key: str, per_class: int, seed: int = 11) -> DataFrame:
    """About ``per_class`` rows of each class, the same ones on every run."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_rows")).withColumnRenamed(label, "_class")
    picked = rows.join(F.broadcast(counts), F.col(label) == F.col("_class"))
    return picked.filter(unit_hash(seed, F.col(key)) * F.col("_rows") < per_class).drop("_class", "_rows")
