"""Ranks of rows in groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpointed


def spread_rank(df: DataFrame, group: list[str], place: str, ties: list[Column], name: str, total: str) -> DataFrame:
    """Add ``name``, the 0-based rank of a row in its group by ``place`` and
    then ``ties``, and ``total``, the rows of the group.

    ``place`` is spread evenly over [0, 1), so cutting that range into equal
    slices makes slices of similar size. Rows are ranked inside their slice
    and moved up by the rows of the slices before it. The number of slices
    follows the shuffle partitions; the ranks do not depend on it."""
    slices = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_slice", F.floor(F.col(place) * slices))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    sizes = checkpointed(sizes.select(*[F.col(g).alias(f"_g_{g}") for g in group], F.col("_slice").alias("_at"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias(total)))
    same = F.col("_slice") == F.col("_at")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    inside = F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(place, *ties)) - 1
    ranked = df.withColumn("_inside", inside).join(sizes, same)
    return ranked.withColumn(name, F.col("_before") + F.col("_inside")).drop("_slice", "_inside", "_at", "_before", *[f"_g_{g}" for g in group])


def running_totals(df: DataFrame, group: list[str], block: Column, order: list[Column | str], totals: dict[str, Column]) -> DataFrame:
    """Add each of ``totals`` summed over the rows of the group up to and with
    this one, in the order of ``block`` and then of ``order``.

    Rows are added up inside their block and then moved up by the blocks before
    it, so a group of any size is spread over tasks if its blocks are small."""
    df = df.withColumns({"_block": block, **{f"_v_{name}": value for name, value in totals.items()}})
    sums = df.groupBy(*group, "_block").agg(*[F.sum(f"_v_{name}").alias(name) for name in totals])
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, "_block"]
    sums = sums.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_b_{name}") for name in totals])
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({f"_v_{name}": F.sum(f"_v_{name}").over(inside) for name in totals})
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = df.join(sums, same).withColumns({name: F.col(f"_v_{name}") + F.col(f"_b_{name}") for name in totals})
    return joined.drop("_block", *[f"_k_{k}" for k in keys], *[f"_{at}_{name}" for at in "vb" for name in totals])
