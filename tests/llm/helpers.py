"""Rows for the operators' tests. All texts, pages and secrets are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int, str | None] | list[tuple], source: str | None = "web") -> DataFrame:
    """A documents table; rows may be (doc_id, text) or (doc_id, text, source)."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(r[0], r[1], None, r[2] if len(r) > 2 else source, None) for r in rows], DOCS)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented words in a reproducible order."""
    rng = random.Random(seed)
    names = ["".join(random.Random(n).choices("abdegiklmnoprstu", k=3 + n % 6)) for n in range(vocabulary)]
    return " ".join(rng.choice(names) for _ in range(words))
