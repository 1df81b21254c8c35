"""The history of contests: any split of the lines gives the same spans."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.plans import history
from tally.plans.contests import raw_contests
from tally.session import new_run_dir
from tests.compare import assert_same_rows


def test_order_and_repeats_do_not_matter(spark, odd_dir):
    raw, table = raw_contests(spark, odd_dir), new_run_dir(spark, "history-parts")
    for part in (2, 0, 1):
        history.extend_history(table, raw.filter(F.pmod("line_id", F.lit(3)) == part))
    once = history.contest_history(spark, odd_dir, cutoff="2015-06-01 00:00:00").toPandas()
    assert_same_rows(history.read_history(spark, table), once)
    stored = lambda: spark.read.parquet(history.HISTORY_TABLE.current(spark, table)).count()
    before = stored()
    history.extend_history(table, raw)
    assert stored() == before
