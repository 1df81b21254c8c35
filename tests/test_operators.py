"""Generic operators on small hand-built frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tally.operators import correlation
from tally.operators.correlation import average_ranks, spearman_matrix_long, spread_ranks
from tally.operators.dimension import lookup
from tally.operators.ranking import global_position
from tally.operators.upsert import VersionedTable
from tally.session import new_run_dir


def test_global_position_matches_a_sort(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]  # (day, id, payload); (day, id) unique
    df = spark.createDataFrame(rows, "day int, id int, payload int").repartition(9)
    got = global_position(df, ["day", "id"]).toPandas().sort_values("pos")
    assert list(got.pos) == list(range(1, 501))
    expected = sorted(rows, key=lambda r: (r[0], r[1]))
    assert [tuple(x) for x in got[["day", "id", "payload"]].itertuples(index=False)] == expected


def test_average_ranks_with_ties(spark):
    vals = [("a", 3.0), ("a", 1.0), ("a", 3.0), ("a", 2.0), ("b", 5.0), ("b", 5.0), ("b", 5.0)]
    df = spark.createDataFrame(vals, "g string, v double").repartition(3)
    got = {(r["g"], r["v"]): r["rank"] for r in average_ranks(df, ["g"], "v").collect()}
    assert got == {("a", 1.0): 1.0, ("a", 2.0): 2.0, ("a", 3.0): 3.5, ("b", 5.0): 2.0}
    assert {(r["g"], r["v"]): r["rank"] for r in spread_ranks(df, ["g"], "v").collect()} == got


def test_spearman_moves_usual_groups_once_and_spreads_large_ones(spark, monkeypatch):
    rows = [(g, float(i % 5), float(i * 7 % 11), None if i == 3 else float(i % 2)) for g in (1, 2, None) for i in range(30 * (g or 1))]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double").repartition(3)
    cells = lambda matrix: {(r["g"], r["feature_x"], r["feature_y"]): (r["n"], r["r"]) for r in matrix.collect()}
    usual = spearman_matrix_long(df, ["g"], ["a", "b", "c"])
    want = cells(usual)
    assert usual._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning") == 1
    # Rows without a group are in no matrix, nor are rows that lack a feature.
    assert len(want) == 18 and {(g, n) for (g, *_), (n, _) in want.items()} == {(1, 29), (2, 59)}
    frame = df.dropna().toPandas()
    for g in (1, 2):
        r = frame[frame.g == g][["a", "b", "c"]].corr("spearman")
        assert all(want[g, x, y][1] == pytest.approx(r.loc[x, y]) for x in "abc" for y in "abc")
    for most in (10, 40):  # both groups are large, and one of them
        monkeypatch.setattr(correlation, "LARGE_GROUP", most)
        spread = cells(spearman_matrix_long(df, ["g"], ["a", "b", "c"]))
        assert {k: n for k, (n, _) in spread.items()} == {k: n for k, (n, _) in want.items()}
        assert all(spread[k][1] == pytest.approx(r) for k, (_, r) in want.items())


SCHEMA = StructType(
    [
        StructField("part", LongType()),
        StructField("k", LongType()),
        StructField("v", StringType()),
        StructField("status", StringType()),
        StructField("at", TimestampType()),
    ]
)
T = dt.datetime(2024, 1, 1)


TABLE = VersionedTable(SCHEMA, ["part", "k"], ["at"])


def _rows(spark, path):
    return sorted(tuple(r) for r in TABLE.read(spark, path).select("part", "k", "v", "status").collect())


def test_upsert_latest_wins_and_is_idempotent(spark):
    path = new_run_dir(spark, "upsert-test")
    assert _rows(spark, path) == []
    first = spark.createDataFrame([(1, 1, "a", "held", T), (1, 2, "b", "held", T), (2, 1, "c", "held", T)], SCHEMA)
    TABLE.upsert(first, path)
    later = T + dt.timedelta(hours=1)
    # part 1: key 1 updated, key 3 inserted; part 2: its only key removed (kept as a marked row)
    update = spark.createDataFrame([(1, 1, "a2", "held", later), (1, 3, "d", "held", later), (2, 1, "c", "gone", later)], SCHEMA)
    TABLE.upsert(update, path)
    want = [(1, 1, "a2", "held"), (1, 2, "b", "held"), (1, 3, "d", "held"), (2, 1, "c", "gone")]
    assert _rows(spark, path) == want
    # the same rows again, and an older report, change nothing
    stored = lambda: spark.read.parquet(TABLE.current(spark, path)).count()
    assert stored() == 6
    TABLE.upsert(update, path)
    TABLE.upsert(first, path)
    assert _rows(spark, path) == want and stored() == 6
    TABLE.compact(spark, path)
    assert _rows(spark, path) == want and stored() == 4


def test_reading_a_table_needs_no_shuffle(spark):
    path = new_run_dir(spark, "upsert-plan")
    rows = spark.range(100).select(F.lit(1).cast("long").alias("part"), F.col("id").alias("k"), F.lit("a").alias("v"), F.lit("held").alias("status"), F.lit(T).alias("at"))
    for hours in range(12):
        TABLE.upsert(rows.withColumn("at", F.lit(T + dt.timedelta(hours=hours))), path)
    # Many upserts have started a new generation by themselves.
    assert TABLE.current(spark, path) > f"{path}/000001"
    read = TABLE.read(spark, path)
    assert read.count() == 100 and "Exchange" not in read._jdf.queryExecution().executedPlan().toString()


def test_an_upsert_that_stops_midway_loses_nothing(spark):
    path = new_run_dir(spark, "upsert-stop")
    rows = spark.range(0, 100, 1, 4).select(F.lit(1).alias("part"), F.col("id").cast("int").alias("k"), F.lit("a").alias("v"), F.lit("held").alias("status"), F.lit(T).alias("at"))
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMA.fields])
    TABLE.upsert(rows, path)
    before = _rows(spark, path)
    late = rows.withColumn("at", F.lit(T + dt.timedelta(hours=1)))
    broken = late.withColumn("v", F.when(F.col("k") == 90, F.raise_error(F.lit("stopped")).cast("string")).otherwise("b"))
    with pytest.raises(Exception, match="stopped"):
        TABLE.upsert(broken, path)
    assert _rows(spark, path) == before
    TABLE.upsert(late.withColumn("v", F.lit("b")), path)
    assert {r[2] for r in _rows(spark, path)} == {"b"}


def test_lookup_refuses_repeated_keys(spark):
    facts = spark.createDataFrame([(1,), (None,)], "k long")
    dim = spark.createDataFrame([(1, "a"), (None, "x"), (None, "y")], "k long, v string")
    got = lookup(facts, dim, F.col("k"), "k", {"v": "v"}, defaults={"v": "?"})
    assert sorted(r.v for r in got.collect()) == ["?", "a"]
    with pytest.raises(ValueError, match="same k"):
        lookup(facts, dim.union(dim), F.col("k"), "k", {"v": "v"})
