"""Removed bytes are compared with a dictionary of all stretches. All texts are
made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tally.llm.repeated_passages import LENGTH, _Steps, document_repeats, without_repeats
from tests.llm.helpers import documents, prose


def left_over(texts):
    """(spans, rest) of every text in order, by looking up all its stretches."""
    seen, results = set(), []
    for data in texts:
        covered = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            if data[at : at + LENGTH] in seen:
                covered[at : at + LENGTH] = b"\1" * LENGTH
            seen.add(data[at : at + LENGTH])
        spans = [at for at in range(len(data)) if covered[at] and not (at and covered[at - 1])]
        results.append((len(spans), bytes(b for b, gone in zip(data, covered) if not gone)))
    return results


def test_equals_a_dictionary_of_all_stretches(spark):
    rng = random.Random(4)
    common = [prose(n, 40) for n in range(6)]
    texts = [" ".join(rng.choice(common)[rng.randrange(60) :] if rng.random() < 0.4 else prose(100 + n * 9 + k, rng.randrange(30)) for k in range(6)) for n in range(120)]
    texts += [texts[3], texts[4][:-1] + "!", texts[5][50:149], texts[5][50:150], texts[5][49:151], "", None]
    texts += ["-" * 99, "-" * 100, "-" * 101, "ab" * 300, "é" * 50, "é" * 51, "x" + "é" * 60, prose(7, 30) * 4]
    # Longer than one segment, with a change in the middle of its copy.
    long = prose(8, 9000)
    texts += [long, long[:30_000] + "#" + long[30_000:]]
    docs = documents(spark, dict(enumerate(texts))).repartition(5)
    got = {r.doc_id: (len(r.removed), bytes(r.kept)) for r in without_repeats(docs).collect()}
    expected = left_over([(t or "").encode() for t in texts])
    assert [got[n] for n in range(len(texts))] == expected


def test_missing_and_repeated_ids(spark):
    passage, other = prose(1, 60), prose(2, 60)
    rows = [(None, passage), (5, "tail of it " + passage), (7, other), (7, other), (7, other + " and more"), (9, None)]
    docs = documents(spark, rows).withColumnsRenamed({"lang": "kept", "source": "removed", "n_chars": "_note"})
    got = without_repeats(docs).collect()
    assert len(got) == len(rows)
    kept = {(r.doc_id, r.text): bytes(r.kept).decode() for r in got}
    assert kept[None, passage] == passage and kept[5, "tail of it " + passage] == "tail of it "
    # Two equal rows are one document; it or the longer one comes first.
    sevens = sorted(len(kept[7, t]) for t in (other, other + " and more"))
    assert sevens in ([0, len(other) + 9], [9, len(other)])
    assert kept[9, None] == ""
    assert without_repeats(docs.limit(0)).count() == 0


def test_texts_are_cut_up_twice_and_moved_without_a_copy(spark, monkeypatch):
    plans, keep = [], _Steps.keep
    plan = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(_Steps, "keep", lambda steps, rows: plans.append(plan(rows)) or keep(steps, rows))
    found = without_repeats(documents(spark, {1: prose(1, 60), 2: prose(1, 60) + " end"}))
    # Once for the samples of all texts, once for the blocks at the edges of repeats.
    assert sum(p.count("MapInArrow") for p in plans) == 2
    above, below = plan(found).split("Join LeftOuter")
    assert "as binary" in above and "as binary" not in below


def test_report(spark, tmp_path):
    passage = prose(3, 60)
    documents(spark, {2: passage, 1: passage + " end", 3: None}).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_repeats(spark, str(tmp_path)).orderBy(F.col("doc_id")).collect()}
    whole = (passage + " end").encode()
    assert got[1] == (len(whole), 0, 0, hashlib.sha256(whole).hexdigest())
    assert got[2] == (len(passage), len(passage), 1, hashlib.sha256(b"").hexdigest())
    assert got[3] == (0, 0, 0, hashlib.sha256(b"").hexdigest())
