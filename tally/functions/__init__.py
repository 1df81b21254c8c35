"""Column expressions shared by all jobs. All are built-in Spark functions
(JVM side, whole-stage codegen); the only Python function is the Student-t
p-value, applied to already aggregated rows."""

from tally.functions.text import WHITE_SPACE_CLASS, strip_ws, clean_text, is_digit_string
from tally.functions.numeric import (
    NUMBER_PATTERN,
    parse_number,
    parse_percent,
    round_half_even,
    pct,
    safe_div,
)
from tally.functions.stats import student_t_two_sided_p, t_pvalue

__all__ = [
    "WHITE_SPACE_CLASS",
    "strip_ws",
    "clean_text",
    "is_digit_string",
    "NUMBER_PATTERN",
    "parse_number",
    "parse_percent",
    "round_half_even",
    "pct",
    "safe_div",
    "student_t_two_sided_p",
    "t_pvalue",
]
