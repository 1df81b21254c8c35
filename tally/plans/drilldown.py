"""Tables to explore results of any size: density cells for scatter plots,
totals on several levels, and a first look at new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.dimension import lookup, measured_side
from tally.operators.distribution import axis_step, nested_cells
from tally.operators.ranking import top_n_per_group
from tally.plans import sqlparts as S
from tally.plans.contests import load_clean
from tally.plans.geography import MAIN_PARTIES
from tally.sources.tables import read_table

# Scatter plots: x and y column, and the ends of both axes.
PLOTS = {
    "gender": ("male_pct", "female_pct", 45.0, 55.0),
    "poverty_turnout": ("poverty_rate", "turnout_pct", 0.0, 100.0),
    "poverty_literacy": ("poverty_rate", "literacy_rate", 0.0, 100.0),
}
LEVELS = 7

PREVIEW_COLUMNS = ["division", "constituency_name", "winner_party", "turnout_pct", "male_pct", "female_pct", "trans_pct"]


def scatter_density_cells(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Contests per cell and party for each scatter plot of an election, from 2
    to 128 steps an axis. A viewer draws the level that fits its zoom, so the
    size of a picture does not grow with the number of contests."""
    c = load_clean(spark, base_dir, position=False, clean=clean)
    cells = [
        F.struct(F.lit(plot).alias("plot"), axis_step(F.col(x), low, high, LEVELS).alias("cell_x"), axis_step(F.col(y), low, high, LEVELS).alias("cell_y"))
        for plot, (x, y, low, high) in PLOTS.items()
    ]
    shown = F.array(*[F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), cell) for cell, (x, y, *_) in zip(cells, PLOTS.values())])
    points = c.select("election_id", F.col("party_simple").alias("party"), F.explode(F.array_compact(shown)).alias("_cell")).select("election_id", "party", "_cell.*")
    counted = nested_cells(points, ["election_id", "plot", "party"], LEVELS)
    return counted.select("election_id", "plot", "level", "cell_x", "cell_y", "party", F.col("points").alias("contests"))


def totals_by_level(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Seats, voters and votes per division, election, kind of election and
    overall. Contests are added up once, per division; the levels above add up
    those sums."""
    c = load_clean(spark, base_dir, party=False, position=False, clean=clean)
    voters = ["male_voters", "female_voters", "transgender_voters", "total_voters", "cast_votes"]
    seats = {"seats": F.lit(1), **{f"{p.lower()}_seats": F.when(F.col("winner_party") == p, 1).otherwise(0) for p in MAIN_PARTIES}}
    divisions = c.groupBy("election_id", "division").agg(*[F.sum(v).alias(n) for n, v in seats.items()], *[F.coalesce(F.sum(v), F.lit(0.0)).alias(v) for v in voters])
    divisions = lookup(divisions, read_table(spark, base_dir, "elections"), F.col("election_id"), "election_id", {"kind": "kind"})
    path = ["kind", "election_id", "division"]
    rolled = divisions.groupingSets([path[:n] for n in range(4)], *path).agg(F.grouping_id().alias("_finer"), *[F.sum(n).alias(n) for n in [*seats, *voters]])
    # The grouping id has a bit for each column that a level leaves out.
    level = F.element_at(F.create_map(*[F.lit(v) for pair in {0: "division", 1: "election", 3: "kind", 7: "overall"}.items() for v in pair]), F.col("_finer").cast("int"))
    # Without contests there is no overall row either.
    return rolled.filter("seats IS NOT NULL").select(level.alias("level"), *path, *seats, *voters)


def clean_contest_preview(spark: SparkSession, base_dir: str, clean: DataFrame | None = None, rows: int = 5) -> DataFrame:
    """The number of clean contests of each election and the first of them."""
    c = load_clean(spark, base_dir, party=False, position=False, clean=clean)
    first = top_n_per_group(c, ["election_id"], [F.col("constituency_no")], rows)
    sizes = c.groupBy("election_id").agg(F.count(F.lit(1)).alias("contests"))
    return first.join(measured_side(sizes), "election_id").select("election_id", "constituency_no", "contests", *PREVIEW_COLUMNS)


# reference SQL (DuckDB)


def _points_sql(plot: str) -> str:
    x, y, low, high = PLOTS[plot]
    steps = ", ".join(f"CAST(least(greatest(floor(({v} - {low}) * 2 ** k / {high - low}), 0), 2 ** k - 1) AS INTEGER) AS cell_{axis}" for axis, v in (("x", x), ("y", y)))
    return f"SELECT election_id, '{plot}' AS plot, k AS level, {steps}, party_simple AS party FROM clean, levels WHERE {x} IS NOT NULL AND {y} IS NOT NULL"


SCATTER_DENSITY_SQL = S.with_clean(
    f"""
, levels AS (SELECT CAST(unnest(range(1, {LEVELS + 1})) AS INTEGER) AS k),
points AS ({" UNION ALL ".join(map(_points_sql, PLOTS))})
SELECT *, count(*) AS contests FROM points GROUP BY ALL
"""
)

TOTALS_BY_LEVEL_SQL = S.with_clean(
    """
, k AS (SELECT c.*, e.kind FROM clean c LEFT JOIN elections e USING (election_id)),
sums AS (
  SELECT grouping(kind, election_id, division) AS finer, kind, election_id, division, count(*) AS seats,
    count(*) FILTER (WHERE winner_party = 'UPA') AS upa_seats, count(*) FILTER (WHERE winner_party = 'PLF') AS plf_seats,
    coalesce(sum(male_voters), 0.0) AS male_voters, coalesce(sum(female_voters), 0.0) AS female_voters,
    coalesce(sum(transgender_voters), 0.0) AS transgender_voters, coalesce(sum(total_voters), 0.0) AS total_voters,
    coalesce(sum(cast_votes), 0.0) AS cast_votes
  FROM k GROUP BY GROUPING SETS ((), (kind), (kind, election_id), (kind, election_id, division))
)
SELECT CASE finer WHEN 0 THEN 'division' WHEN 1 THEN 'election' WHEN 3 THEN 'kind' ELSE 'overall' END AS level,
  * EXCLUDE (finer) FROM sums WHERE seats > 0
"""
)

CLEAN_CONTEST_PREVIEW_SQL = S.with_clean(
    """
SELECT election_id, constituency_no, count(*) OVER (PARTITION BY election_id) AS contests, division, constituency_name,
  winner_party, turnout_pct, male_pct, female_pct, trans_pct
FROM clean QUALIFY row_number() OVER (PARTITION BY election_id ORDER BY constituency_no) <= 5
"""
)
