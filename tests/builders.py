"""Small hand-built input tables written as Parquet, for rule tests."""

from __future__ import annotations

import datetime as dt

from tally.sources.tables import (
    CONTEST_RESULTS_SCHEMA,
    DIVISIONS_SCHEMA,
    ELECTIONS_SCHEMA,
    PARTIES_SCHEMA,
    REFERENDUM_RESULTS_SCHEMA,
)

T0 = dt.datetime(2024, 1, 7, 18, 0, 0)

DIVISIONS = [("North", 24.0, 90.0), ("South", 22.0, 91.0)]
PARTIES = [("UPA", "United Party", 1950, True), ("PLF", "People's Front", 1970, True), ("XYZ", "Small Party", None, False)]
ELECTIONS = [(1, "General 2024", "general", dt.date(2024, 1, 7), 300, dt.datetime(2023, 11, 1))]


def line(line_id, no, *, at=T0, election=1, file="main.csv", line_no=None, division="North", name="Place",
         winner="A", party="UPA", wv="1,000", runner="B", rparty="PLF", rv="800", margin="200",
         total="2,000", male="1000", female="990", trans="10", poverty="20.5", literacy="60"):
    """One published data line (all values as text)."""
    return (line_id, election, file, line_no or line_id + 2, at, no, division, name, poverty, literacy,
            winner, party, wv, runner, rparty, rv, margin, total, male, female, trans)


def banner_and_header(first_id, file="main.csv", at=T0, election=1):
    """The two lines every file starts with."""
    banner = (first_id, election, file, 1, at, "Results of the general election") + (None,) * 15
    header = (first_id + 1, election, file, 2, at, "constituency_no", "division", "constituency_name", "poverty_rate",
              "literacy_rate", "winner_candidate", "winner_party", "winner_votes", "runner_candidate", "runner_party",
              "runner_votes", "margin", "total_voters", "male_voters", "female_voters", "transgender_voters")
    return [banner, header]


def write_tables(spark, base_dir, contest_lines, referendum_lines=()):
    """Write the five tables below ``base_dir`` in the layout the jobs read."""
    spark.createDataFrame(list(contest_lines), CONTEST_RESULTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{base_dir}/contest_results.parquet")
    spark.createDataFrame(list(referendum_lines), REFERENDUM_RESULTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{base_dir}/referendum_results.parquet")
    spark.createDataFrame(DIVISIONS, DIVISIONS_SCHEMA).write.mode("overwrite").parquet(f"{base_dir}/divisions.parquet")
    spark.createDataFrame(PARTIES, PARTIES_SCHEMA).write.mode("overwrite").parquet(f"{base_dir}/parties.parquet")
    spark.createDataFrame(ELECTIONS, ELECTIONS_SCHEMA).write.mode("overwrite").parquet(f"{base_dir}/elections.parquet")
    return base_dir
