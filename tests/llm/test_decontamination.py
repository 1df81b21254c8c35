"""Benchmark questions are found as they are and with other values filled in."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tally.llm.byte_cnn import text_buffer
from tally.llm.decontamination import NAME, NUMBER, UNIT, compare, contaminated, drop_contaminated, template_words
from tests.llm.helpers import documents, prose

QUESTION = "If the farmer Anna has 12 red apples and gives 5 of them to her brother Paul, who eats 2 kg, then how many apples does Anna have left?"
OTHER = "If the farmer Maria has 340 red apples and gives 17 of them to her brother Otto, who eats 9 pounds, then how many apples does Maria have left?"
MIXED_UP = "If the farmer Maria has 340 red apples and gives 17 of them to her brother Maria, who eats 9 kg, then how many apples does Otto have left?"


def words(text):
    return template_words(*text_buffer(pa.array([text])))


def test_placeholders():
    found = words("So Anna took 1,250.75 km. Then she ate 3 km, said Élan and IBM")
    kinds = [{int(NUMBER): "number", int(NAME): "name", int(UNIT): "unit"}.get(int(t), "") for t in found.template]
    assert kinds == ["", "name", "", "number", "unit", "", "", "", "number", "unit", "", "", "", ""]
    assert len(words("").row) == 0 and len(words(" .,").row) == 0 and len(words("a").row) == 1


def test_words_do_not_run_across_rows():
    together = template_words(*text_buffer(pa.array(["ab", "", None, "cd 1", "2"])))
    assert list(together.row) == [0, 3, 3, 4]
    assert np.array_equal(together.literal[:2], np.concatenate([words("ab").literal, words("cd").literal]))


def test_slots_must_be_consistent():
    assert compare(QUESTION, QUESTION) == (1.0, 1.0, 0)
    covered, consistent, changed = compare(prose(3, 100) + " " + OTHER, QUESTION)
    assert covered > 0.9 and consistent == 1 and changed >= 6
    assert compare(MIXED_UP, QUESTION)[1] < 1
    assert compare("", QUESTION)[0] == 0


def test_contaminated_documents(spark):
    items = {n: prose(100 + n, 15 + 5 * n) for n in range(5)} | {7: QUESTION, 8: None, 9: "too short"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = {n: prose(n, 400) for n in range(50)}
    texts |= {100 + n: f"{prose(n, 200)} {items[n]}\n{prose(n + 9, 300)}" for n in range(5)}
    texts |= {200: f"{prose(1, 50)}.\n{OTHER}", 201: QUESTION, 202: None, 203: "", 204: prose(8, 60_000, 3000) + " " + items[0], 205: "too short"}
    texts |= {206: " ".join(items[4].split()[:5])}
    docs = documents(spark, [*texts.items(), (201, QUESTION)])
    found = sorted((r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect())
    assert found == [(100, 0), (101, 1), (102, 2), (103, 3), (104, 4), (200, 7), (201, 7), (204, 0), (205, 9)]
    clean = drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(set(texts) - {d for d, _ in found})
    assert contaminated(docs.limit(0), benchmark).count() == 0
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def test_missing_and_shared_ids(spark):
    benchmark = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    held, clean = f"{prose(1, 40)}. {OTHER}", prose(2, 90)
    docs = documents(spark, [(None, held), (None, clean), (1, held), (1, clean), (1, clean), (2, None)]).withColumnRenamed("n_chars", "row")
    assert sorted((r.doc_id or 0, r.text or "") for r in drop_contaminated(docs, benchmark).collect()) == sorted([(0, clean), (1, clean), (1, clean), (2, "")])
    assert sorted((r.doc_id or 0, r.item_id) for r in contaminated(docs, benchmark).collect()) == [(0, 7), (1, 7)]


def test_one_shared_window_is_enough(spark):
    items = {n: prose(500 + n, 15) for n in range(60)}
    texts = {n: " ".join([prose(n, 80), *(w if k != 7 else "edited" for k, w in enumerate(t.split())), prose(n + 60, 80)]) for n, t in items.items()}
    found = contaminated(documents(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(n, n) for n in items]


def test_values_and_insertions_of_other_lengths():
    renamed = QUESTION.replace("Anna", "Mary Ann").replace("Paul", "Jean Luc")
    assert compare(f"{prose(3, 100)}. {renamed}", QUESTION) == (1.0, 1.0, 3)
    assert compare(QUESTION, renamed)[:2] == (1.0, 1.0)
    split = QUESTION.split()
    longer = " ".join([*split[:9], "juicy", *split[9:18], "hungry", *split[18:], "now"])
    covered, consistent, changed = compare(f"{prose(3, 70)}. {longer} {prose(4, 90)}", QUESTION)
    assert covered > 0.9 and consistent == 1 and changed == 0


def test_items_without_a_window(spark):
    dense = "Add 1 2 3 to 4 5 6 of 7 8 9 for 10 11 12"
    items = {1: "What is 17 times 23?", 2: dense, 3: "17 + 23", 4: "?"}
    texts = {1: f"{prose(1, 40)}. What is 17 times 23? {prose(2, 40)}", 2: "He asked Anna What is 5 times 6", 3: "what is 5 times 6", 4: f"{prose(3, 9)}\n{dense}", 5: "17 and 24, 17 23", 6: "What is 17 over 23?"}
    found = contaminated(documents(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.changed_values) for r in found.collect()) == [(1, 1, 0), (3, 1, 2), (4, 2, 0), (5, 3, 0)]
    assert compare("He asked Anna What is 17 times 23", items[1]) == (1.0, 1.0, 0)
