"""The cleaning rules of the contests table on small hand-built files."""

from __future__ import annotations

import datetime as dt

import pytest

from tally.functions.numeric import NUMBER_PATTERN
from tally.plans import clusters, contests
from tally.sources.tables import CONTEST_RESULTS_SCHEMA
from tests.builders import T0, banner_and_header, line, write_tables

LATER = T0 + dt.timedelta(days=10)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    lines = banner_and_header(1)
    lines += [
        line(10, "1"),
        line(10, "1"),  # loaded twice
        line(11, " 2", division=" north\t", party=" upa", wv="-", rv="n.a."),
        line(12, "3 ", winner="Election postponed", party=None, wv=None, rv=None, margin=None),
        line(13, "4", party="  "),  # no winning party
        line(14, "5", total="0", division="Nowhere", party="XYZ"),
        line(15, "6", wv="1200", margin="400"),
        line(16, "6", at=T0, wv="1100", margin="300"),  # same time as 15: greater line id wins
        line(17, "7", at=T0, wv="500", rv="400", margin="100", party="PLF"),
    ]
    # a correction file re-reports contest 7 and postpones contest 1
    lines += banner_and_header(30, file="correction.csv", at=LATER)
    lines += [
        line(32, "7", at=LATER, file="correction.csv", wv="600", rv="400", margin="200", winner="C", party="PLF"),
        line(33, "1", at=LATER, file="correction.csv", winner="Election postponed", party=None, wv=None, rv=None, margin=None),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("clean_rules")), lines)


def _by_no(df):
    return {r["constituency_no"]: r for r in df.collect()}


def test_held_contests_and_latest_line(spark, base):
    got = _by_no(contests.clean_contest_results(spark, base))
    assert sorted(got) == [2, 5, 6, 7]  # 1 postponed later, 3 postponed, 4 without party
    assert got[6]["line_id"] == 16 and got[6]["winner_votes"] == 1100.0
    assert got[7]["line_id"] == 32 and got[7]["winner_candidate"] == "C" and got[7]["margin"] == 200.0


def test_typed_values_and_shares(spark, base):
    got = _by_no(contests.clean_contest_results(spark, base))
    two = got[2]
    assert two["division"] == "north" and two["winner_party"] == "upa"
    assert two["winner_votes"] is None and two["cast_votes"] is None and two["turnout_pct"] is None
    assert two["party_simple"] == "Other"  # 'upa' is not the tracked code 'UPA'
    assert (two["lat"], two["lon"]) == (0.0, 0.0)  # 'north' is not the division 'North'
    five = got[5]
    assert five["turnout_pct"] is None and five["male_pct"] is None  # zero registered voters
    assert (five["lat"], five["lon"]) == (0.0, 0.0) and five["party_simple"] == "Other"
    seven = got[7]
    assert seven["cast_votes"] == 1000.0 and seven["turnout_pct"] == 50.0
    assert seven["male_pct"] == 50.0 and seven["female_pct"] == 49.5 and seven["trans_pct"] == 0.5
    assert seven["margin_pct"] == 33.33 and seven["party_simple"] == "PLF" and seven["lat"] == 24.0


def test_reject_reasons(spark, base):
    rejects = {r["line_id"]: r["reason"] for r in contests.contest_reject_lines(spark, base).collect()}
    assert rejects == {10: "superseded", 33: "postponed", 12: "postponed", 13: "no_party", 15: "superseded", 17: "superseded"}


def test_lines_are_parsed_before_the_contest_shuffle(spark, base, tmp_path, monkeypatch):
    shuffled, versions = [], contests.contest_versions
    monkeypatch.setattr(contests, "contest_versions", lambda lines: shuffled.append(dict(lines.dtypes)) or versions(lines))
    lookups = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("divisions", "parties"))
    paths = contests.write_clean_tables(contests.raw_contests(spark, base), *lookups, str(tmp_path))
    assert {shuffled[0][c] for c in contests.NUMBER_COLUMNS} == {"double"} and "turnout_pct" not in shuffled[0]
    # The reject table is made from the parsed lines as well.
    monkeypatch.undo()
    written = spark.read.parquet(paths["contest_rejects"])
    assert sorted(written.collect()) == sorted(contests.contest_reject_lines(spark, base).collect())


def test_missing_input_column_fails(spark, tmp_path):
    path = str(tmp_path)
    df = spark.createDataFrame([line(1, "1")], CONTEST_RESULTS_SCHEMA).drop("margin")
    df.write.parquet(f"{path}/contest_results.parquet")
    with pytest.raises(ValueError, match="margin"):
        contests.raw_contests(spark, path)


def test_overview_counts(spark, base):
    row = contests.election_overview(spark, base).collect()[0]
    assert (row["contests"], row["held"], row["postponed"], row["corrected"]) == (7, 4, 2, 3)


def test_filters_do_not_parse_numbers_again(spark, base, capsys):
    """Eight published numbers go into the clustering set, each parsed in one place."""
    clusters.cluster_training_set(spark, base).explain()
    assert capsys.readouterr().out.count(NUMBER_PATTERN) == 8
