"""Stretches of a text that repeat themselves, such as looping model output.

A run is a stretch of words with smallest period q (words q apart are equal),
at least two periods and ``LEAST_WORDS`` long, that cannot be extended.

Suffixes of the word sequence are united by decreasing common prefix (LCP), as
Kruskal's algorithm adds edges. Every class keeps its positions in order. Two
positions that become neighbours in a class, no further apart than their
common prefix, start a run whose period is their distance. If a third position
were between them, the period would not be the smallest. So each run is found
once, at its first word.

Work and memory follow the longest single text; texts are independent.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12


def _prefix_ranks(ids: np.ndarray) -> list[np.ndarray]:
    """Ranks of the suffixes by their first 1, 2, 4, ... words, until no two
    are equal. A suffix that ends earlier comes first and equals no other."""
    levels, width = [ids], 1
    while True:
        later = np.zeros(len(ids), np.int64)
        later[:-width] = levels[-1][width:] + 1
        _, ranks, sizes = np.unique(levels[-1] * (len(ids) + 1) + later, return_inverse=True, return_counts=True)
        levels.append(ranks)
        width *= 2
        if sizes.max() == 1 or width >= len(ids):
            return levels


def _common_prefixes(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``left`` and ``right`` share."""
    size, shared = len(levels[0]), np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = (a < size) & (b < size)
        same = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
        shared += same * (1 << level)
    return shared


def _new_neighbours(added: list[int], many: list[int]) -> Iterator[tuple[int, int]]:
    """The neighbours in ``many`` of which just one is in ``added``."""
    for k, at in enumerate(added):
        place = bisect_left(many, at)
        if place and (k == 0 or many[place - 1] != added[k - 1]):
            yield many[place - 1], at
        if place + 1 < len(many) and (k + 1 == len(added) or many[place + 1] != added[k + 1]):
            yield at, many[place + 1]


def find_runs(words: list, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs in ``words`` as (start, length, period), in that order."""
    if len(words) < least_words:
        return []
    ids = np.fromiter(map(defaultdict(count().__next__).__getitem__, words), np.int64, len(words))
    levels = _prefix_ranks(ids)
    order = np.argsort(levels[-1], kind="stable")
    shared = _common_prefixes(levels, order[:-1], order[1:])
    # A run of n words with period q has a common prefix of n - q >= n / 2.
    edges = np.flatnonzero(shared >= max(1, (least_words + 1) // 2))
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    runs, parent, members = [], {}, {}

    def root(at: int) -> int:
        while (above := parent.get(at, at)) != at:
            parent[at] = at = parent.get(above, above)
        return at

    for a, b, prefix in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        a, b = root(a), root(b)
        few, many = members.pop(a, [a]), members.pop(b, [b])
        if len(few) > len(many):
            a, b, few, many = b, a, many, few
        for at in few:
            insort(many, at)
        parent[a], members[b] = b, many
        for start, again in _new_neighbours(few, many):
            period = again - start
            if period <= prefix and period + prefix >= least_words and (start == 0 or ids[start - 1] != ids[again - 1]):
                runs.append((start, period + prefix, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without what a run repeats: each run keeps one period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[at] for at in np.flatnonzero(kept).tolist()]


def _look(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    # Without an argument, bytes are split at ASCII white space and nothing else.
    words = (text or "").encode().split()
    runs = find_runs(words)
    return runs, b" ".join(collapse(words, runs) if runs else words).decode()


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, an array of (start, length, period) counted in words, and
    ``collapsed``, the text with one period of each run, its words joined by
    one space. Columns of these names are replaced.

    A null or empty text has no runs and collapses to an empty text."""
    look = F.udf(_look, "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>", useArrow=True)
    return docs.drop("runs", "collapsed").withColumn("_found", look(F.col(text))).select("*", "_found.*").drop("_found")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the number of runs, the longest one
    (the first of equals; null if there is none) and digests of all runs and of
    the collapsed text, to compare two versions of a corpus."""
    ranked = F.transform("runs", lambda r: F.struct((-r.length).alias("least"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = with_runs(docs.select("doc_id", "text")).withColumn("_top", F.array_min(ranked))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_top.start",
        "_top.length",
        "_top.period",
        F.floor(1000 * F.col("_top.length") / F.col("_top.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
