"""Latest report per key: one window pass over the lines of each key.

Results are re-published (correction files) and some lines were loaded twice.
For every key (e.g. a contest) the lines are ordered newest first by
publication time, ties to the greater line id. A single window (one shuffle on
the key, one sort) yields, per line:

  _rn          1 for the counted line (the latest; a copy of it gets 2)
  _latest_id   line id of the counted line of the key
  _first_copy  false for the second and later copies of one line id
  _versions    number of distinct line ids of the key
  and, for chosen columns, their value on the earliest line of the key.

Copies share every column, so they sit next to each other in this order and
the copy test needs only the previous row. No line is collected into a group
buffer; a key with many lines is just a longer sorted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def annotate_versions(
    df: DataFrame,
    keys: list[str],
    time_col: str = "reported_at",
    id_col: str = "line_id",
    earliest: list[str] | None = None,
) -> DataFrame:
    """Add the window columns described in the module docstring.

    ``earliest`` names columns whose value on the key's earliest line (oldest
    time, ties to the smaller id) is added as ``_first_<name>``.
    """
    order = [F.col(time_col).desc(), F.col(id_col).desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_id = F.lag(F.col(id_col)).over(w)
    first_copy = prev_id.isNull() | (prev_id != F.col(id_col))
    out = df.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.first(F.col(id_col)).over(whole).alias("_latest_id"),
        first_copy.alias("_first_copy"),
    )
    out = out.withColumn(
        "_versions", F.sum(F.col("_first_copy").cast("long")).over(whole)
    )
    for c in earliest or []:
        out = out.withColumn(f"_first_{c}", F.last(F.col(c)).over(whole))
    return out


def latest_only(annotated: DataFrame) -> DataFrame:
    """The counted (latest) line of each key."""
    return annotated.filter(F.col("_rn") == 1)
