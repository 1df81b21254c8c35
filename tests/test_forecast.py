"""The forecast learns from earlier elections and uses only facts known before
the vote. All results are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tally.plans.forecast import pre_election_forecast
from tally.sources.tables import ELECTIONS_SCHEMA
from tests.builders import line, write_tables

VOTE_DAYS = {1: dt.date(2020, 1, 1), 2: dt.date(2024, 6, 1)}


def tables(spark, folder, votes="1,000", past_parties=("UPA", "PLF")):
    """UPA wins where poverty is high; the later election has a new division."""
    lines = []
    for election in VOTE_DAYS:
        for no in range(1, 61):
            party = "UPA" if no % 2 else "PLF"
            rate = 40 + no % 7 if no % 2 else 10 + no % 7
            if election == 2 or party in past_parties:
                lines.append(line(election * 1000 + no, str(no), election=election, party=party, poverty=str(rate), literacy="60",
                                  wv=votes if election == 2 else "1,000", division="Newland" if election == 2 and no > 50 else "North"))
    write_tables(spark, folder, lines)
    days = [(e, f"E{e}", "general", day, 300, dt.datetime(2019, 1, 1)) for e, day in VOTE_DAYS.items()]
    spark.createDataFrame(days, ELECTIONS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/elections.parquet")
    return str(folder)


def test_forecast(spark, tmp_path):
    rows = {r.constituency_no: r for r in pre_election_forecast(spark, tables(spark, tmp_path / "a")).collect()}
    assert len(rows) == 60 and all(r.election_id == 2 and r.label == r.prediction for r in rows.values())
    other = pre_election_forecast(spark, tables(spark, tmp_path / "b", votes="7")).collect()
    assert {r.constituency_no: r.probability for r in other} == {no: r.probability for no, r in rows.items()}


def test_no_forecast_from_one_party(spark, tmp_path):
    assert pre_election_forecast(spark, tables(spark, tmp_path / "c", past_parties=("UPA",))).isEmpty()
