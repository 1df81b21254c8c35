"""What is known of every candidate over all elections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import WHITE_SPACE_CLASS
from tally.plans import sqlparts as S
from tally.plans.contests import load_clean


def person(name: Column) -> Column:
    """The form in which names of one person are equal: lower case, single
    spaces, and without one leading 'dr. '."""
    spaced = F.trim(F.regexp_replace(F.lower(name), f"{WHITE_SPACE_CLASS}+", " "))
    return F.regexp_replace(spaced, r"^dr\. ", "")


def candidate_history(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Contests fought and won, elections, votes and parties of each person.

    Winner and runner-up of a clean contest are a candidacy each. Namesakes
    count as one person."""
    c = load_clean(spark, base_dir, party=False, position=False, clean=clean)
    sides = F.array(*[
        F.struct(F.col(f"{side}_candidate").alias("candidate"), F.col(f"{side}_party").alias("party"), F.col(f"{side}_votes").alias("votes"), F.lit(int(side == "winner")).alias("won"))
        for side in ("winner", "runner")
    ])
    each = c.select("election_id", F.inline(sides)).filter("candidate IS NOT NULL")
    return each.groupBy(person(F.col("candidate")).alias("name")).agg(
        F.count(F.lit(1)).alias("candidacies"),
        F.sum("won").alias("wins"),
        F.count_distinct("election_id").alias("elections"),
        F.coalesce(F.sum("votes"), F.lit(0.0)).alias("votes"),
        F.array_sort(F.collect_set("party")).alias("parties"),
    )


# reference SQL (DuckDB)

CANDIDATE_HISTORY_SQL = S.with_clean(
    f"""
, each_side AS (
  SELECT election_id, winner_candidate AS candidate, winner_party AS party, winner_votes AS votes, 1 AS won FROM clean
  UNION ALL SELECT election_id, runner_candidate, runner_party, runner_votes, 0 FROM clean
)
SELECT regexp_replace(trim(regexp_replace(lower(candidate), '{WHITE_SPACE_CLASS}+', ' ', 'g')), '^dr\\. ', '') AS name,
  count(*) AS candidacies, CAST(sum(won) AS BIGINT) AS wins, count(DISTINCT election_id) AS elections,
  coalesce(sum(votes), 0.0) AS votes, coalesce(list_sort(list(DISTINCT party) FILTER (WHERE party IS NOT NULL)), []) AS parties
FROM each_side WHERE candidate IS NOT NULL GROUP BY 1
"""
)
