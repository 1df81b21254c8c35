"""Cleaning expressions on hand-built values, including the odd spellings
found in published files."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tally.functions.numeric import parse_number, parse_percent, pct, round_half_even
from tally.functions.stats import student_t_two_sided_p
from tally.functions.text import clean_text, is_digit_string, strip_ws

NUMBERS = [
    ("1,234", 1234.0),
    (" 1234 ", 1234.0),
    (" 12,000 ", 12000.0),
    ("\t42　", 42.0),
    ("-5", -5.0),
    ("+3.5", 3.5),
    (".5", 0.5),
    ("1e3", 1000.0),
    ("0", 0.0),
    ("-", None),
    ("—", None),
    ("n.a.", None),
    ("N/A", None),
    ("nan", None),
    ("NaN", None),
    ("NULL", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("12%", None),
    ("Infinity", None),
    ("1d", None),
    ("1e999", None),
    ("1.2.3", None),
]


def _one_col(spark, values):
    schema = StructType([StructField("v", StringType())])
    return spark.createDataFrame([(v,) for v in values], schema)


def test_parse_number(spark):
    df = _one_col(spark, [v for v, _ in NUMBERS])
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [e for _, e in NUMBERS]


def test_parse_percent_lenient_and_strict(spark):
    df = _one_col(spark, [" 81.58%", "40%", "7", None, "  "])
    got = [r[0] for r in df.select(parse_percent("v", strict=False)).collect()]
    assert got == [81.58, 40.0, 7.0, None, None]
    bad = _one_col(spark, ["abc%"])
    assert bad.select(parse_percent("v", strict=False)).collect()[0][0] is None
    with pytest.raises(Exception):
        bad.select(parse_percent("v", strict=True)).collect()


def test_text_cleaning(spark):
    df = _one_col(spark, ["  Dhaka\t", " UPA", "upa ", "", "   ", None, "Dr.  Rahman"])
    got = [tuple(r) for r in df.select(strip_ws("v"), clean_text("v")).collect()]
    assert got == [
        ("Dhaka", "Dhaka"),
        ("UPA", "UPA"),
        ("upa", "upa"),
        ("", None),
        ("", None),
        (None, None),
        ("Dr.  Rahman", "Dr.  Rahman"),
    ]


def test_digit_strings(spark):
    df = _one_col(spark, ["12", " 7", "7 ", "1a", "", None, "Constituency", "-3"])
    assert [r[0] for r in df.select(is_digit_string("v")).collect()] == [True, True, True, False, False, False, False, False]


def test_rounding_and_percentages(spark):
    df = spark.createDataFrame([(1.0, 8.0), (2.0, 0.0), (None, 5.0), (1.0, 3.0), (0.125, 1.0)], "n double, d double")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [12.5, None, None, 33.33, 12.5]
    halves = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (3.5,)], "x double")
    assert [r[0] for r in halves.select(round_half_even(F.col("x"), 2)).collect()][:1] == [0.12]
    assert [r[0] for r in halves.select(round_half_even(F.col("x"), 0)).collect()][2:] == [2.0, 4.0]


def test_student_t_p_closed_forms():
    # df = 1 is the Cauchy law: P(|T| >= 1) = 1/2.
    assert math.isclose(student_t_two_sided_p(1.0, 1.0), 0.5, rel_tol=1e-9)
    # df = 2: P(|T| >= t) = 1 - t / sqrt(t^2 + 2).
    for t in [0.3, 1.0, 2.5, 7.0]:
        assert math.isclose(student_t_two_sided_p(t, 2.0), 1 - t / math.sqrt(t * t + 2), rel_tol=1e-9)
    # Large df tends to the normal law: p(1.959964) -> 0.05.
    assert abs(student_t_two_sided_p(1.959964, 1e7) - 0.05) < 1e-5
    assert student_t_two_sided_p(0.0, 5.0) == pytest.approx(1.0)
