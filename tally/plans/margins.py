"""Winning-margin views: histogram, exact and approximate medians, and the
largest and smallest margins of each election."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.distribution import approx_quantiles, histogram, quantiles
from tally.operators.ranking import top_n_per_group
from tally.plans import sqlparts as S
from tally.plans.contests import load_clean

HIGH_MARGIN = 50000.0


def _margins(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    return load_clean(spark, base_dir, party=False, position=False, clean=clean).filter(F.col("margin").isNotNull())


def margin_histogram(spark: SparkSession, base_dir: str, bins: int = 40, clean: DataFrame | None = None) -> DataFrame:
    """Equal-width histogram of margins per election (empty bins included)."""
    return histogram(_margins(spark, base_dir, clean=clean), ["election_id"], "margin", bins, "contests")


def margin_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median margin per election (mean of the middle two for even n)."""
    return quantiles(_margins(spark, base_dir), ["election_id"], "margin", [0.5], ["median"])


def margin_median_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median margin from a bounded-memory sketch (rank error <= n/accuracy)."""
    return approx_quantiles(_margins(spark, base_dir), ["election_id"], "margin", [0.5], ["median"], accuracy)


def margin_extremes(spark: SparkSession, base_dir: str, largest: int = 8, smallest: int = 7, clean: DataFrame | None = None) -> DataFrame:
    """The ``largest`` highest and ``smallest`` lowest margins per election,
    ties by constituency number, flagged 'high' above 50,000 else 'tight'."""
    m = _margins(spark, base_dir, clean=clean).select("election_id", "constituency_no", "constituency_name", "winner_party", "margin")
    hi = top_n_per_group(m, ["election_id"], [F.col("margin").desc(), F.col("constituency_no").asc()], largest, "pos")
    lo = top_n_per_group(m, ["election_id"], [F.col("margin").asc(), F.col("constituency_no").asc()], smallest, "pos")
    both = hi.withColumn("side", F.lit("largest")).unionByName(lo.withColumn("side", F.lit("smallest")))
    flag = F.when(F.col("margin") > HIGH_MARGIN, F.lit("high")).otherwise(F.lit("tight"))
    return both.select(
        "election_id", "side", F.col("pos").cast("int"), "constituency_no", "constituency_name", "winner_party", "margin",
        flag.alias("flag"),
    )


# reference SQL (DuckDB)

MARGIN_HISTOGRAM_SQL = S.with_clean(
    """
, m AS (SELECT election_id, margin AS v FROM clean WHERE margin IS NOT NULL),
r AS (
  SELECT election_id,
    CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM m GROUP BY election_id
), r2 AS (SELECT *, (hi - lo) / 40.0 AS w FROM r),
c AS (
  SELECT m.election_id, CAST(least(floor((m.v - r2.lo) / r2.w) + 1, 40) AS INT) AS bin, count(*) AS contests
  FROM m JOIN r2 USING (election_id) GROUP BY ALL
),
grid AS (SELECT election_id, lo, w, CAST(b AS INT) AS bin FROM r2, range(1, 41) t(b))
SELECT g.election_id, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
  coalesce(c.contests, 0) AS contests
FROM grid g LEFT JOIN c USING (election_id, bin)
"""
)

MARGIN_MEDIAN_SQL = S.with_clean(
    """
SELECT election_id, count(margin) AS n, median(margin) AS median FROM clean WHERE margin IS NOT NULL GROUP BY election_id
"""
)

MARGIN_EXTREMES_SQL = S.with_clean(
    """
, m AS (SELECT election_id, constituency_no, constituency_name, winner_party, margin FROM clean WHERE margin IS NOT NULL),
hi AS (SELECT *, 'largest' AS side, row_number() OVER (PARTITION BY election_id ORDER BY margin DESC, constituency_no) AS pos FROM m),
lo AS (SELECT *, 'smallest' AS side, row_number() OVER (PARTITION BY election_id ORDER BY margin, constituency_no) AS pos FROM m)
SELECT election_id, side, CAST(pos AS INT) AS pos, constituency_no, constituency_name, winner_party, margin,
  CASE WHEN margin > 50000 THEN 'high' ELSE 'tight' END AS flag
FROM (SELECT * FROM hi WHERE pos <= 8 UNION ALL SELECT * FROM lo WHERE pos <= 7)
"""
)
