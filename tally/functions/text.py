"""Text cleaning expressions.

Spark's ``trim`` removes only the ASCII space; the results files also carry
tabs and no-break spaces, so stripping uses a regular expression over the
Unicode White_Space characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
# Written with \x{..} escapes, which Java and RE2 (DuckDB) both read.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same characters as a plain string, for character trimming.
WHITE_SPACE_CHARS = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (null stays null).

    Character trimming (``btrim``) rather than a regular expression: it runs
    in generated code without a regex matcher per value."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Strip outer white space; an empty result becomes null; case is kept."""
    s = strip_ws(c)
    return F.when(s != "", s)


def is_digit_string(c: Column | str) -> Column:
    """True when the stripped text is one or more ASCII digits."""
    return F.coalesce(strip_ws(c).rlike("^[0-9]+$"), F.lit(False))
