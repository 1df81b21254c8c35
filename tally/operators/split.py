"""Reproducible train/test assignment by hashing the row key.

``randomSplit`` depends on partitioning and row order; hashing the key with a
seed does not, and a row keeps its side when other rows are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10000


def hash_bucket(keys: list[str], seed: int) -> Column:
    """0..9999 from the first 28 bits of md5('k1:k2:...:seed')."""
    text = F.concat_ws(":", *[F.col(k).cast("string") for k in keys], F.lit(str(seed)))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 7), 16, 10).cast("bigint"), F.lit(BUCKETS))


def hash_split(df: DataFrame, keys: list[str], train_fraction: float = 0.8, seed: int = 42, name: str = "split") -> DataFrame:
    """Add ``name`` = 'train' for about ``train_fraction`` of the keys, else 'test'."""
    cut = int(round(train_fraction * BUCKETS))
    return df.withColumn(name, F.when(hash_bucket(keys, seed) < cut, F.lit("train")).otherwise(F.lit("test")))
