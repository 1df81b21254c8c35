"""Joins to small lookup tables (divisions, parties, elections).

A lookup side is broadcast only after a bounded row count proves it small;
beyond the bound the join is left to the planner (sort-merge, or a runtime
broadcast chosen by adaptive execution on measured sizes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a lookup table that is broadcast by hint.
MAX_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows+1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint if its row count is proven within ``max_rows``."""
    return F.broadcast(dim) if has_at_most(dim, max_rows) else dim


def measured_side(df: DataFrame) -> DataFrame:
    """A join side derived from the data itself (per-group statistics).

    No count job is run ahead, which would compute the whole upstream plan
    once more: adaptive execution measures the side after its shuffle and
    turns the join into a broadcast join only when the measured size is below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise the join
    stays a shuffle join."""
    return df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    dim_key: str,
    values: dict[str, str],
    defaults: dict[str, object] | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add columns looked up in a key-unique dimension, with defaults.

    ``values`` maps dimension column -> new column name; a fact row without a
    match (or with a null key) gets ``defaults[new name]`` (null if absent).
    A key that the dimension holds twice fails the job, as fact rows would
    repeat. One small job counts the dimension for this and for its size.
    """
    defaults = defaults or {}
    tag = "_lk_"
    d = dim.select(
        F.col(dim_key).alias(f"{tag}key"), *[F.col(src).alias(f"{tag}{dst}") for src, dst in values.items()]
    )
    key = F.col(f"{tag}key")
    keys = d.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    rows, most = keys.agg(F.sum("_rows"), F.max(F.when(key.isNotNull(), F.col("_rows")))).first()
    if (most or 0) > 1:
        raise ValueError(f"lookup table has rows with the same {dim_key}")
    side = F.broadcast(d) if (rows or 0) <= max_rows else d
    joined = fact.join(side, fact_key == F.col(f"{tag}key"), "left")
    out = joined
    for dst in values.values():
        v = F.col(f"{tag}{dst}")
        if dst in defaults and defaults[dst] is not None:
            v = F.coalesce(v, F.lit(defaults[dst]))
        out = out.withColumn(dst, v)
    return out.drop(f"{tag}key", *[f"{tag}{dst}" for dst in values.values()])


def semi_filter(fact: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Keep fact rows whose key occurs in ``keys`` (a left-semi join); the
    keys side is sized at run time (see :func:`measured_side`)."""
    return fact.join(measured_side(keys), on, "left_semi")
