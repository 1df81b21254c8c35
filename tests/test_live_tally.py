"""The seat tally that a stream of result lines keeps current."""

from __future__ import annotations

import datetime as dt

from tally.sources.tables import CONTEST_RESULTS_SCHEMA, read_table
from tally.streaming import live
from tests.builders import T0, line, write_tables

LATER = T0 + dt.timedelta(days=1)


def test_seats_follow_corrections_and_a_batch_is_read_once(spark, tmp_path):
    base, landing, out = write_tables(spark, f"{tmp_path}/tables", []), f"{tmp_path}/landing", f"{tmp_path}/out"
    divisions, parties = (read_table(spark, base, name) for name in ("divisions", "parties"))

    def land(*lines):
        """The rows read for these lines, and the tally after them."""
        spark.createDataFrame(lines, CONTEST_RESULTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        feed = live.start_seat_feed(spark, live.contest_line_stream(spark, landing), divisions, parties, out, f"{tmp_path}/progress")
        feed.awaitTermination()
        return sum(p.numInputRows for p in feed.recentProgress), sorted(tuple(r) for r in live.read_seat_tally(spark, out).collect())

    # A line without an election belongs to no tally.
    first = [line(1, "1"), line(2, "2"), line(3, "1", election=2, party="PLF"), line(4, "3", election=None)]
    assert land(*first) == (4, [(1, "UPA", 2), (2, "PLF", 1)])
    # The winner changes, a contest is postponed, and election 2 is not reported again.
    second = [line(5, "1", at=LATER, party="PLF"), line(6, "2", at=LATER, winner="Election postponed", party=None)]
    assert land(*second) == (2, [(1, "PLF", 1), (2, "PLF", 1)])
