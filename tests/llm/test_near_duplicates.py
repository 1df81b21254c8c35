"""Fingerprints and groups against a comparison of all pairs."""

from __future__ import annotations

import xxhash

from tally.llm.near_duplicates import close_pairs, drop_near_duplicates, near_duplicates
from tests.llm.helpers import documents, prose


def fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lower.split() if lower.isascii() else [w for w in lower.replace("\n", " ").split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def bits(a: str, b: str) -> int:
    return (fingerprint(a) ^ fingerprint(b)).bit_count()


def groups(prints: dict[int, int]) -> dict[int, int]:
    label = {d: d for d in prints}
    while True:
        new = {a: min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
        if new == label:
            return label
        label = new


def corpus() -> dict[int, str | None]:
    texts: dict[int, str | None] = {900: None, 901: "", 902: " \n", 903: "One two", 904: "ONE two", 905: "É one two three"}
    for n in range(12):
        words = prose(n, 300 + 40 * n).split()
        for copy in range(6):
            texts[n * 10 + copy] = " ".join(w if (i * 7 + copy) % 400 else f"new{copy}" for i, w in enumerate(words))
    return texts | {1000: texts[3], 1001: texts[3]}


def test_groups_match_all_pairs(spark):
    texts = corpus()
    rows = near_duplicates(documents(spark, texts)).collect()
    prints = {d: fingerprint(t) for d, t in texts.items()}
    assert {r.doc_id: r.fingerprint for r in rows} == {d: f"{f:016x}" for d, f in prints.items()}
    wanted = groups(prints)
    assert {r.doc_id: r.component_id for r in rows} == wanted
    assert len(set(wanted.values())) < len(texts) - 20
    docs = documents(spark, [*texts.items(), (0, texts[0])])
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(wanted.values()))


def test_every_close_pair_is_met(spark):
    base = 0x8F3C_55AA_0FF0_1234
    flips = [0, 1, 1 << 63, (1 << 63) | 1, 0b111, (1 << 31) | (1 << 32), (7 << 40), (3 << 20) | (1 << 50), 0b1111, (1 << 63) | (1 << 62) | (1 << 31)]
    values = [base ^ f for f in flips] + [0, (1 << 64) - 1]
    rows = [(n, v - (1 << 64) if v >> 63 else v) for n, v in enumerate(values)]
    for bits in range(5):
        found = {tuple(r) for r in close_pairs(spark.createDataFrame(rows, "_id long, _simhash long"), bits).collect()}
        assert found == {(a, b) for a in range(len(values)) for b in range(a + 1, len(values)) if (values[a] ^ values[b]).bit_count() <= bits}


def test_no_documents(spark):
    assert near_duplicates(documents(spark, {}).limit(0)).count() == 0


def test_rows_without_an_id_link_others(spark):
    words = prose(5, 60).split()
    chain, last = [" ".join(words)], fingerprint(" ".join(words))
    for n in range(60):
        text = " ".join([*words[:n], "other", *words[n + 1 :]])
        if 1 <= (fingerprint(text) ^ last).bit_count():
            chain.append(text)
    far = next((a, b, c) for a in chain for b in chain for c in chain if max(bits(a, b), bits(b, c)) <= 3 < bits(a, c))
    rows = near_duplicates(documents(spark, [(4, far[0]), (None, far[1]), (6, far[2]), (None, prose(8, 90))])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.component_id) == [(0, 4), (4, 4), (6, 4)]


def test_missing_and_repeated_ids_lose_no_text(spark):
    a, b, c, d = (prose(n, 200) for n in range(70, 74))
    rows = [(None, a), (None, a), (None, b), (1, b), (2, c), (2, d), (2, d), (3, c)]
    kept = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (1, b), (2, c), (2, d)])
