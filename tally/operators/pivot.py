"""Two-key counts as a wide table with a fixed list of columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_counts(df: DataFrame, group: list[str], label: str, values: dict[str, str]) -> DataFrame:
    """Count rows per group for each listed label, one column per label.

    ``values`` maps label value -> output column. The list is explicit, so no
    job is spent finding the distinct labels and the schema is stable; a label
    that never occurs gives a column of zeros. Rows whose label is not listed
    are not counted. This is one partially aggregated group-by (conditional
    counts), not a shuffle per label.
    """
    return df.groupBy(*group).agg(
        *[F.count_if(F.col(label) == F.lit(v)).alias(out) for v, out in values.items()]
    )
