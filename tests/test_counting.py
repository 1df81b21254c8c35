"""Seats, digits, turnout and map texts against plain Python over the clean rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.functions.numeric import one_decimal
from tally.plans.contests import load_clean


@pytest.fixture(scope="module")
def contests(spark, odd_dir):
    return load_clean(spark, odd_dir, party=False, position=False).collect()


def test_one_decimal_is_exact(spark):
    values = [0.25, 0.35, 0.75, 0.05, 99.95, 100.0, 0.0, 61.349999, 61.35, 12.25, 1e-20, 0.9500000000000001, 7.450000000000001, -2.25]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", one_decimal(F.col("v")).alias("t")).collect()
    assert [r.t for r in got] == [f"{r.v:.1f}" for r in got]
