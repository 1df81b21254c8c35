"""The trie is compared with one built turn by turn. All chats are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tally.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(chats):
    members = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    nodes = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [n for n in below if not any(len(o) == len(n) + 1 and o[:-1] == n for o in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        children = sum(len(o) == len(node) + 1 for o in below)
        nodes.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=lambda n: n[:2])


def check(spark, rows, chats):
    got = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    assert sorted((tuple(r) for r in got.collect()), key=lambda n: n[:2]) == expected(chats)


def test_trie_equals_one_built_turn_by_turn(spark):
    rng = random.Random(2)
    chats = {c: [(rng.choice(["user", "bot"]), rng.choice(["", "é", "yes"])) for _ in range(rng.randrange(5))] for c in range(1000, 1080)}
    chats |= {c: [("user", "the same")] * 3 for c in range(5, 3000, 7)}
    rows = [(c, 3 * n - 4, *turn) for c, turns in chats.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    check(spark, rows, chats)


def test_long_chats_and_odd_rows(spark):
    long = [("user", str(n % 3)) for n in range(2500)]
    chats = {1: long, 2: long[:1100], 3: long[:1100], 4: [], 5: [("", "")], 6: [("", ""), ("a", "b")]}
    rows = [(c, n, *turn) for c in (1, 2, 3) for n, turn in enumerate(chats[c])]
    rows += [(5, None, None, None), (6, 0, "a", "b"), (6, None, None, ""), (None, 1, "user", "of no chat")]
    got = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in chats], "conv_id long")).collect()
    by_place = {(r.conv_id, r.depth): r for r in got}
    assert len(got) == 1 + 2500 + 2
    assert by_place[1, 1100].ends_sha256 == hashlib.sha256(b"2,3").hexdigest() and by_place[1, 1100].n_convs == 3
    assert by_place[1, 0].n_leaves == 2 and by_place[1, 0].saved_tokens == 2 * 1100
    assert by_place[5, 1].n_children == 1 and by_place[6, 2].parent_conv_id == 5


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
