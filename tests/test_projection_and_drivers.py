"""Projections of a running count, and a regression with a level per election."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tally.operators.correlation import within_group_ols
from tally.plans.contests import load_clean


def with_dummies(rows, features):
    """Coefficients and standard errors by a regression with a column per group."""
    groups = sorted({r[0] for r in rows})
    x = np.array([[*map(float, r[1:-1]), *(float(r[0] == g) for g in groups)] for r in rows])
    y = np.array([r[-1] for r in rows], float)
    size = np.abs(x).max(axis=0)
    found = np.linalg.lstsq(x / size, y, rcond=None)[0]
    rest = y - x / size @ found
    errors = np.sqrt(rest @ rest / (len(y) - x.shape[1]) * np.diag(np.linalg.inv((x / size).T @ (x / size))))
    return {f: (found[n] / size[n], errors[n] / size[n]) for n, f in enumerate(features)}


def test_coefficients_that_are_not_unique(spark):
    schema = "g int, a double, b double, y double"
    rows = [(n % 2, float(n), 2.0 * n, float(n * n)) for n in range(9)]
    for some in (rows, [(g, a, 1.0, y) for g, a, _, y in rows], []):
        found = within_group_ols(spark.createDataFrame(some, schema), ["g"], ["a", "b"], "y").collect()
        assert [(r.feature, r.coefficient, r.std_error, r.n) for r in found] == [("a", None, None, len(some)), ("b", None, None, len(some))]
    exact = within_group_ols(spark.createDataFrame([(1, 1.0, 0.0, 3.0), (1, 2.0, 0.0, 5.0), (1, 2.0, 1.0, 9.0)], schema), ["g"], ["a", "b"], "y").collect()
    assert [r.coefficient for r in exact] == pytest.approx([2.0, 4.0]) and exact[0].std_error is None
