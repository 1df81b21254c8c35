"""Runs are compared with a search over all periods. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from tally.llm.periodic_runs import collapse, find_runs, run_report, with_runs
from tests.llm.helpers import documents, prose


def all_runs(words, least=12):
    """Every maximal stretch of every period, the smallest period of each."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= least:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    for case in range(600):
        words = [rng.choice("abcd"[: 1 + case % 4]) for _ in range(rng.randrange(70))]
        if case % 3 == 0:
            cycle = [rng.choice("abcdef") for _ in range(rng.randrange(1, 15))]
            words = words[:10] + cycle * rng.randrange(2, 6) + words[10:]
        for least in (2, 7, 12):
            assert find_runs(words, least) == all_runs(words, least), (words, least)


def test_long_loops():
    tail = prose(3, 700).split() * 5
    assert find_runs(["once"] + tail) == [(1, 3500, 700)]
    assert find_runs(["a"] * 50_000) == [(0, 50_000, 1)]


def test_one_period_of_each_run_is_kept():
    words = "x a b a b a b a b a b a b a y".split()
    assert find_runs(words) == [(1, 13, 2)]
    assert collapse(words, find_runs(words)) == "x a b y".split()


def test_report_of_odd_rows(spark):
    # A no-break space does not end a word.
    loop = "eins zwei\u00a0drei\t" * 9
    rows = [(1, loop), (1, loop), (2, None), (None, ""), (3, " \n"), (4, "only  once\nhere"), (5, "a " * 13 + "b " * 13)]
    got = run_report(documents(spark, rows)).collect()
    empty = hashlib.sha256(b"").hexdigest()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    assert by_id[1][1:6] == (1, 0, 18, 2, 9000)
    assert by_id[1].runs_sha256 == hashlib.sha256(b"0,18,2\n").hexdigest()
    assert by_id[1].collapsed_sha256 == hashlib.sha256("eins zwei\u00a0drei".encode()).hexdigest()
    for doc in (2, None, 3):
        assert by_id[doc][1:] == (0, None, None, None, None, empty, empty)
    assert by_id[4].collapsed_sha256 == hashlib.sha256(b"only once here").hexdigest()
    assert by_id[5][1:6] == (2, 0, 13, 1, 13000)


def test_columns_of_the_same_name_are_replaced(spark):
    docs = documents(spark, {1: "a " * 20}).withColumnsRenamed({"lang": "runs", "source": "collapsed"})
    (row,) = with_runs(docs).collect()
    assert row.collapsed == "a" and row.runs[0].length == 20
    assert with_runs(docs.limit(0)).count() == 0
