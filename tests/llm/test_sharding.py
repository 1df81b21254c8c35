"""Shards are equal in number, gapless, and each has the mixture of all."""

from __future__ import annotations

from collections import Counter

from tally.llm.sharding import interleave
from tests.llm.helpers import documents, prose


def test_every_shard_has_the_mixture(spark):
    sizes = {"hot": 700, "b": 160, None: 90, "c": 53}
    rows = [(n * 10 + k, prose(n % 50, 5) if n % 9 else None, source) for k, (source, size) in enumerate(sizes.items()) for n in range(size)]
    rows += [(99999, "same", f"one{n}") for n in range(40)] + [(99999, "same", "hot")] * 3
    docs = documents(spark, rows).withColumnRenamed("n_chars", "slot")
    got = interleave(docs, 7).collect()
    counts = Counter(r.shard for r in got)
    assert sorted(counts) == list(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    assert {s: sorted(r.slot for r in got if r.shard == s) for s in counts} == {s: list(range(n)) for s, n in counts.items()}
    for source, size in sizes.items():
        each = Counter(r.shard for r in got if r.source == source)
        assert all(abs(each[s] - size / 7) <= 3 for s in range(7))
    again = interleave(docs.repartition(3), 7).collect()
    assert sorted((r.doc_id, r.source or "", r.shard, r.slot) for r in got) == sorted((r.doc_id, r.source or "", r.shard, r.slot) for r in again)


def test_few_rows(spark):
    assert sorted((r.shard, r.slot) for r in interleave(documents(spark, {1: "a", 2: None}), 8).collect())[0][1] == 0
    assert interleave(documents(spark, {}).limit(0), 8).count() == 0
