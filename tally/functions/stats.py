"""Student-t two-sided p-value.

Spark SQL has no distribution function of Student's t, so the p-value is
integrated numerically by a pandas UDF on aggregated rows (one row per group),
never on raw rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(96)
# Where the integrand has fallen by this many powers of e, the rest is nothing.
NEGLIGIBLE = 45.0


def _log_area(start: np.ndarray, power: np.ndarray) -> np.ndarray:
    """Log of the integral of cos(a) ** power for a from ``start`` to pi / 2."""
    with np.errstate(divide="ignore"):
        end = np.arccos(np.cos(start) * np.exp(-NEGLIGIBLE / power))
        angles = start[:, None] + (end - start)[:, None] * (NODES + 1) / 2
        heights = power[:, None] * (np.log(np.cos(angles)) - np.log(np.cos(start))[:, None])
        return power * np.log(np.cos(start)) + np.log((end - start) / 2 * (np.exp(heights) @ NODE_WEIGHTS))


def student_t_two_sided_p(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom.

    With t = sqrt(df) tan(a) the density becomes a power of cos(a), and the
    p-value is the area beyond a, divided by the area beyond 0. NaN where t or
    df is missing or df is not positive; one degree of freedom has a closed
    form."""
    t, df = np.broadcast_arrays(np.abs(np.asarray(t, float)), np.asarray(df, float))
    out = np.where(np.isnan(t) | ~(df > 0), np.nan, np.where(np.isinf(t), 0.0, 1 - 2 / np.pi * np.arctan(t)))
    inner = np.isfinite(t) & (df > 1)
    power = df[inner] - 1
    angle = np.arctan(t[inner] / np.sqrt(df[inner]))
    out[inner] = np.exp(_log_area(angle, power) - _log_area(np.zeros_like(angle), power))
    return out


@F.pandas_udf(DoubleType())
def _t_pvalue_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(student_t_two_sided_p(t.to_numpy(dtype=float), df.to_numpy(dtype=float)))


def t_pvalue(t: Column, df: Column) -> Column:
    """Two-sided Student-t p-value column; null where t or df is null."""
    p = _t_pvalue_udf(t.cast("double"), df.cast("double"))
    return F.when(t.isNotNull() & df.isNotNull(), F.nanvl(p, F.lit(None).cast("double")))
