"""Ranking and top-n within groups.

``rank_within`` is a row_number window. When it is followed by a ``rank <= n``
filter, Spark inserts a partial group limit before the shuffle, so at most n
rows per group and input partition are moved: a hot group does not land in
one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.dimension import measured_side
from tally.session import checkpointed


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position within each group in the given order."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` with their position."""
    return rank_within(df, group, order, name).filter(F.col(name) <= n)


def top_n_with_rest(
    counts: DataFrame,
    group: list[str],
    label: str,
    value: str,
    order: list[Column],
    n: int,
    rest_label: str = "Others",
) -> DataFrame:
    """Top ``n`` labels of each group plus one row summing all the others.

    The rest row is always present (0 when there are at most n labels), with
    position n + 1. Works on an already aggregated frame (one row per label).
    """
    ranked = rank_within(counts, group, order, "_pos")
    top = ranked.filter(F.col("_pos") <= n).select(*group, F.col(label), F.col("_pos").alias("pos"), F.col(value))
    rest = ranked.groupBy(*group).agg(
        F.coalesce(F.sum(F.when(F.col("_pos") > n, F.col(value))), F.lit(0)).cast(counts.schema[value].dataType).alias(value)
    )
    rest = rest.select(*group, F.lit(rest_label).alias(label), F.lit(n + 1).alias("pos"), F.col(value))
    return top.unionByName(rest)


def share_of_group(df: DataFrame, group: list[str], value: str, name: str = "share_pct") -> DataFrame:
    """value / (sum of value within the group) x 100, on an aggregated frame."""
    total = F.sum(F.col(value)).over(Window.partitionBy(*group))
    return df.withColumn(name, F.try_divide(F.col(value).cast("double") * 100.0, F.when(total != 0, total)))


def global_position(df: DataFrame, order: list[str], name: str = "pos") -> DataFrame:
    """1-based position of every row in the total order of ``order`` (whose
    values must be unique), computed without sorting all rows in one task.

    The sort range-partitions the rows; positions are numbered inside each
    partition, and each partition's offset comes from a tiny aggregate of
    partition sizes. The numbered rows are checkpointed (to the shared
    checkpoint folder) so both uses of the partition ids see the same
    partitioning."""
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    inside = Window.partitionBy("_pid").orderBy(*order)
    local = checkpointed(ordered.withColumn("_in", F.row_number().over(inside)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    placed = local.join(measured_side(offsets), "_pid", "inner")
    return placed.select(*df.columns, (F.col("_off") + F.col("_in")).alias(name))
