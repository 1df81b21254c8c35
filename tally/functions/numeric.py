"""Number parsing, rounding and ratio expressions.

ANSI mode stays on: a plain ``cast`` of junk text fails the job, so parsing is
guarded by a strict pattern and ``try_cast``. NaN never leaves this module
(Spark aggregates propagate NaN, and ``NaN > 0`` is true in Spark), and an
infinite value is treated as missing as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.text import strip_ws

# A plain decimal: optional sign, digits with at most one point, optional
# exponent. Rejects '-', 'nan', 'inf', '12%', '1_000', '1d' and the like.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(v: Column) -> Column:
    """Keep finite values, null for NaN and +/-infinity."""
    return F.when(F.abs(v) < F.lit(_INF), v)


def number_text(c: Column | str) -> Column:
    """A published count without thousands commas and outer Unicode white space."""
    return strip_ws(F.replace(_col(c), F.lit(","), F.lit("")))


def plain_decimal(t: Column | str) -> Column:
    """Text that is a plain decimal -> double (infinite if too large), else null."""
    return F.when(_col(t).rlike(NUMBER_PATTERN), _col(t).try_cast("double"))


def parse_number(c: Column | str) -> Column:
    """Published count as text -> double.

    Thousands commas and outer Unicode white space are removed; what is left
    must be a plain decimal, otherwise the value is null. For many columns see
    :func:`parse_numbers`.
    """
    return finite_or_null(plain_decimal(number_text(c)))


def parse_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with each of ``columns`` parsed as by :func:`parse_number`.

    Each step has a projection of its own, so that the text is cleaned and read
    once a value; in one expression Spark would repeat these wherever it names them."""
    for step in (number_text, plain_decimal, lambda c: finite_or_null(F.col(c))):
        df = df.withColumns({c: step(c) for c in columns})
    return df


def parse_percent(c: Column | str, strict: bool = True) -> Column:
    """Percent text such as ' 81.58%' -> 81.58.

    Outer white space and one trailing '%' are removed. With ``strict`` a
    present value that still is not a number fails the job (as a malformed
    published percentage should); otherwise it becomes null.
    """
    s = strip_ws(_col(c))
    s = strip_ws(F.regexp_replace(s, "%$", ""))
    v = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    if not strict:
        return finite_or_null(v)
    return F.when(
        s.isNull(), F.lit(None).cast("double")
    ).when(
        v.isNotNull() & (F.abs(v) < F.lit(_INF)), v
    ).otherwise(
        F.raise_error(F.concat(F.lit("percentage is not a number: '"), s, F.lit("'"))).cast("double")
    )


def round_half_even(v: Column, digits: int) -> Column:
    """Round to ``digits`` places, ties to even, by scaling (rint(x*10^d)/10^d)."""
    scale = float(10 ** digits)
    return F.rint(v * F.lit(scale)) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI division would fail)."""
    return F.try_divide(num, F.when(den != 0, den))


def pct(num: Column, den: Column, digits: int | None = None) -> Column:
    """num / den x 100, optionally rounded half-even; null for a 0/null divisor."""
    v = safe_div(num, den) * F.lit(100.0)
    return round_half_even(v, digits) if digits is not None else v


def one_decimal(v: Column) -> Column:
    """The exact value of a double as text with one decimal, halves to even.

    The fraction is scaled to a whole number of 2^-52, which is exact, so that
    0.35 (stored slightly below) becomes 0.3 and not 0.4."""
    size = F.abs(v)
    scaled = (size - F.floor(size)) * F.lit(float(1 << 52))
    # A fraction below 1/2 may have digits beyond 2^-52.
    beyond = (scaled - F.floor(scaled)) * 10
    units = F.floor(scaled) * 10 + F.floor(beyond)
    tenth, rest = F.shiftright(units, 52), units.bitwiseAND(F.lit((1 << 52) - 1))
    half = F.lit(1 << 51)
    over = (rest > half) | ((rest == half) & ((beyond > F.floor(beyond)) | (tenth % 2 == 1)))
    tenths = F.floor(size) * 10 + tenth + over.cast("long")
    sign = F.when((v < 0), "-").otherwise("")
    return F.concat(sign, F.floor(tenths / 10).cast("string"), F.lit("."), (tenths % 10).cast("string"))
