"""Rules that tell prose from junk, run as a short-circuit cascade.

Every rule alone can reject a text. On a sample the cascade measures what each
rule costs and which texts it rejects, then puts the rule first that rejects
most per second, and so on with the texts that are left. The rules become one
CASE expression, which stops at the first rule that rejects: most junk never
reaches the costly rules.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import WORD, table, unit_hash

SAMPLE_ROWS = 2000
SYMBOLS = r"[#*$%&|<>]"


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more.

    Windows are sorted with their places, so equal ones are neighbours; the
    places then give the covered words. Texts without a repeated window, the
    most, stop after a hash set."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def starts(placed: Column) -> Column:
            twice = F.filter(placed, lambda p, k: (p["w"] == F.get(placed, k - 1)["w"]) | (p["w"] == F.get(placed, k + 1)["w"]))
            return F.sort_array(F.transform(F.coalesce(twice, F.array()), lambda p: p["i"]))

        def count(starts: Column) -> Column:
            return F.aggregate(F.transform(starts, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - at, F.lit(3)))), F.lit(0), lambda a, n: a + n)

        return bound(placed, lambda p: bound(starts(p), count))

    return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules of thumb need; a null text is empty.

    ``base_failed`` marks texts of fewer than 50 words and those that repeat
    more than half of their words."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    docs = docs.withColumn("_words", F.regexp_extract_all(body, F.lit(WORD), 0)).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": bound(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
    }).drop("_words")
    return docs.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def rules(text: str = "text") -> dict[str, Column]:
    """By name, the condition under which a rule rejects a text that
    :func:`with_measures` has measured."""
    body, words = F.coalesce(text, F.lit("")), F.col("n_words")
    return {
        "symbols": F.col("n_symbols") > 0.2 * words,
        "word_length": (F.col("word_chars") < 2.5 * words) | (F.col("word_chars") > 15 * words),
        "repeated_lines": F.col("n_dup_lines") > 0.3 * F.size(F.split(body, "\n")),
        "shouting": F.regexp_count(body, F.lit(r"\p{Lu}")) > 0.5 * F.regexp_count(body, F.lit(r"\p{L}")),
        "stuttering": F.regexp_count(body, F.lit(r"(?<!\S)(\S+)\s+\1(?!\S)")) > 0.2 * words,
        "no_letters": F.regexp_count(body, F.lit(r"(?<!\S)\S*\p{L}\S*")) < 0.6 * words,
    }


def cascade_order(docs: DataFrame, conditions: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The names of the rules, that with most rejections per second first.

    ``sample_rows`` texts or so are measured, each rule in a job of its own.
    The later rules are judged by what the earlier ones leave. The order
    changes the work and never the verdict."""
    share = sample_rows / max(1, docs.count())
    sample = docs.filter(unit_hash(29, F.col("text")) < share).persist()

    def seconds(*columns: Column) -> float:
        began = time.perf_counter()
        sample.select(F.count(F.lit(1)), *[F.count_if(c) for c in columns]).collect()
        return time.perf_counter() - began

    try:
        seconds()
        idle = min(seconds() for _ in range(2))
        cost = {name: max(min(seconds(c) for _ in range(2)) - idle, 1e-3) for name, c in conditions.items()}
        outcomes = sample.groupBy(*[F.coalesce(c, F.lit(False)).alias(name) for name, c in conditions.items()]).count().collect()
    finally:
        sample.unpersist()
    order: list[str] = []
    while len(order) < len(conditions):
        left = [row for row in outcomes if not any(row[name] for name in order)]
        order.append(max((n for n in conditions if n not in order), key=lambda n: sum(row["count"] for row in left if row[n]) / cost[n]))
    return order


def judge(docs: DataFrame) -> DataFrame:
    """Add the measures and ``kept``: no rule rejects the text."""
    measured, conditions = with_measures(docs), rules()
    verdict = F.when(F.col("base_failed"), False)
    for name in cascade_order(measured, conditions):
        verdict = verdict.when(conditions[name], False)
    return measured.withColumn("kept", verdict.otherwise(True))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measures and the verdict of the rules for every document."""
    return judge(table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
