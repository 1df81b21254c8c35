"""The maintained contests table: merges equal a fresh clean, are
idempotent, and do not depend on how lines are split into merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.plans import contests, merge
from tally.session import new_run_dir
from tally.sources.tables import read_table
from tests.compare import assert_same_rows


def _lookups(spark, base):
    return read_table(spark, base, "divisions"), read_table(spark, base, "parties")


@pytest.mark.parametrize("cutoff", ["2001-01-01 00:00:00", "2015-06-01 00:00:00", merge.DEFAULT_CUTOFF, "2030-01-01 00:00:00"])
def test_merge_equals_clean_for_any_cutoff(spark, odd_dir, cutoff):
    expected = contests.load_clean(spark, odd_dir).select(*contests.CLEAN_COLUMNS).toPandas()
    got = merge.merge_contest_corrections(spark, odd_dir, cutoff=cutoff)
    assert_same_rows(got, expected, key=contests.CONTEST_KEY)


def test_repeated_merge_is_a_no_op(spark, odd_dir):
    table = new_run_dir(spark, "merge-twice")
    first = merge.merge_contest_corrections(spark, odd_dir, table_dir=table).toPandas()
    raw = contests.raw_contests(spark, odd_dir)
    divisions, parties = _lookups(spark, odd_dir)
    late = raw.filter(F.col("reported_at") > F.lit(merge.DEFAULT_CUTOFF).cast("timestamp"))
    stored = lambda: spark.read.parquet(merge.CONTEST_TABLE.current(spark, table)).count()
    before = stored()
    merge.merge_lines(table, late, divisions, parties)
    assert stored() == before
    assert_same_rows(merge.read_clean_contests(spark, table), first, key=contests.CONTEST_KEY)


def test_merge_order_does_not_matter(spark, odd_dir):
    """Lines merged newest slice first end in the same table as a fresh clean,
    including contests postponed by a later line."""
    raw = contests.raw_contests(spark, odd_dir)
    divisions, parties = _lookups(spark, odd_dir)
    bucket = F.pmod(F.col("line_id"), F.lit(3))
    table = new_run_dir(spark, "merge-order")
    for b in [2, 0, 1]:
        merge.merge_lines(table, raw.filter(bucket == b), divisions, parties)
    expected = contests.load_clean(spark, odd_dir).select(*contests.CLEAN_COLUMNS).toPandas()
    assert_same_rows(merge.read_clean_contests(spark, table), expected, key=contests.CONTEST_KEY)


def test_a_merge_writes_only_what_its_lines_report(spark, odd_dir):
    raw = contests.raw_contests(spark, odd_dir)
    divisions, parties = _lookups(spark, odd_dir)
    table = new_run_dir(spark, "merge-touched")
    merge.merge_lines(table, raw, divisions, parties)
    table_files = lambda: set(spark.read.parquet(merge.CONTEST_TABLE.current(spark, table)).inputFiles())
    before = table_files()
    later = (F.col("reported_at") + F.expr("INTERVAL 1000 DAYS")).alias("reported_at")
    some = raw.filter(F.col("election_id") == 1000).withColumn("reported_at", later).limit(20)
    merge.merge_lines(table, some, divisions, parties)
    after = table_files()
    assert before < after
    assert spark.read.parquet(*(after - before)).count() <= 20
