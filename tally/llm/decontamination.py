"""Benchmark questions in documents, also with other numbers and names.

Texts become templates: numbers, names and units are replaced by typed
placeholders. Windows of template words are hashed and joined with those of
the benchmark. A document that shares a window is then laid beside the
question: it counts if most of the question's template is covered and if the
placeholders were filled consistently, one new value for each old one.

The words of a whole column batch are cut and hashed together in numpy, on
the bytes of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_cnn import text_buffer
from tally.llm.common import small_side, table
from tally.session import checkpointed

WINDOW = 6
LEAST_LITERAL = 3
LEAST_COVERED = 0.5
LEAST_CONSISTENT = 0.8
UNITS = "mm cm m km mg g kg ml l s ms min h inch inches feet miles meters metres grams litres liters seconds minutes hours days weeks years percent dollars euros cents kmh mph"

BLOCK_BYTES = 1 << 20
MARK_BITS = 24

_random = np.random.default_rng(5)
BYTE_KEY = _random.integers(0, 1 << 64, 256, np.uint64)
PLACE_KEY = _random.integers(0, 1 << 64, 4096, np.uint64) | np.uint64(1)
NUMBER, NAME, UNIT = _random.integers(0, 1 << 64, 3, np.uint64)

STEP_KEY = PLACE_KEY[1]
STEP_BACK = np.uint64(pow(int(STEP_KEY), -1, 1 << 64))

_byte = np.arange(256)
DIGIT = (_byte >= 48) & (_byte <= 57)
UPPER = (_byte >= 65) & (_byte <= 90)
LETTER = UPPER | (_byte >= 97) & (_byte <= 122) | (_byte >= 128)
BLANK = np.isin(_byte, [9, 10, 11, 12, 13, 32])
LOWERED = np.where(UPPER, _byte + 32, _byte).astype(np.uint8)


class Words(NamedTuple):
    """One entry per word: its row, hash, template hash, if it is a placeholder,
    and if it is a further name of the person before it."""

    row: np.ndarray
    literal: np.ndarray
    template: np.ndarray
    slot: np.ndarray
    further: np.ndarray


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    mixed = BYTE_KEY[LOWERED[data[inside + np.repeat(starts, lengths)]]] * PLACE_KEY[inside % len(PLACE_KEY)]
    total = np.add.reduceat(mixed, first) if len(first) else np.zeros(0, np.uint64)
    return (total ^ (total >> np.uint64(29))) * PLACE_KEY[0]


def _hash_of(words: str) -> np.ndarray:
    data, offsets = text_buffer(pa.array(words.split()))
    return _hashes(data, offsets[:-1], offsets[1:])


UNIT_HASHES = _hash_of(UNITS)


def single_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words (letters and digits) of texts that lie one after the other.

    A word that starts with a digit is a number; points and commas between
    digits belong to it. A capitalised word is a name unless a sentence starts
    with it. A unit counts as one only after a number."""
    lo, data = int(offsets[0]), data[offsets[0] : offsets[-1]]
    offsets = offsets - lo
    digit = DIGIT[data]
    word = digit | LETTER[data]
    mark = (data[1:-1] == 44) | (data[1:-1] == 46)
    word[1:-1] |= mark & digit[:-2] & digit[2:]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    starts = np.flatnonzero(word & (np.r_[True, ~word[:-1]] | fresh[:-1]))
    ends = np.flatnonzero(word & (np.r_[~word[1:], True] | fresh[1:])) + 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    literal = _hashes(data, starts, ends)
    number = digit[starts]
    # A name: one capital, then a small letter, and before it no sentence end.
    stop = np.r_[0, np.cumsum(np.isin(data, [33, 46, 58, 63, 10]))]
    same = np.r_[False, row[1:] == row[:-1]]
    before = np.r_[0, ends[:-1]]
    capital = UPPER[data[starts]] & (ends - starts > 1) & ~UPPER[data[np.minimum(starts + 1, len(data) - 1)]] if len(starts) else np.zeros(0, bool)
    name = capital & same & (stop[starts] == stop[before])
    unit = np.r_[False, number[:-1]] & same & np.isin(literal, UNIT_HASHES) if len(starts) else capital
    template = np.select([number, name, unit], [NUMBER, NAME, UNIT], literal)
    # Only blanks or hyphens stand between the names of one person.
    apart = np.r_[0, np.cumsum(~(BLANK[data] | (data == 45)))]
    further = name & np.r_[False, name[:-1]] & same & (apart[starts] == apart[before]) if len(starts) else capital
    return Words(row, literal, template, number | name | unit, further)


def names_joined(words: Words) -> Words:
    """The words with all names of a person as one, as people differ in their number."""
    heads = np.flatnonzero(~words.further)
    if not len(heads):
        return words
    place = np.arange(len(words.row)) - np.repeat(heads, np.diff(np.r_[heads, len(words.row)]))
    literal = np.add.reduceat(words.literal * PLACE_KEY[place % len(PLACE_KEY)], heads)
    return Words(words.row[heads], literal, words.template[heads], words.slot[heads], words.further[heads])


def template_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts that lie one after the other, names joined."""
    return names_joined(single_words(data, offsets))


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every window that lies in one text
    and has at least ``LEAST_LITERAL`` words that are not placeholders."""
    n = len(words.row) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, int), np.zeros(0, np.int64)
    total = sum(words.template[j : j + n] * PLACE_KEY[j + 1] for j in range(WINDOW))
    literal = np.r_[0, np.cumsum(~words.slot)]
    good = (words.row[:n] == words.row[WINDOW - 1 :]) & (literal[WINDOW:] - literal[:n] >= LEAST_LITERAL)
    return np.flatnonzero(good), ((total ^ (total >> np.uint64(31))) * PLACE_KEY[0])[good].view(np.int64)


def runs(row: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``length`` words in one text."""
    n = len(row) - length + 1
    if n <= 0:
        return np.zeros(0, int), np.zeros(0, np.int64)
    power, back = (np.cumprod(np.r_[np.uint64(1), np.full(len(row) - 1, base, np.uint64)]) for base in (STEP_KEY, STEP_BACK))
    sums = np.r_[np.uint64(0), np.cumsum(hashes * power)]
    total = (sums[length:] - sums[:n]) * back[:n]
    at = np.flatnonzero(row[:n] == row[length - 1 :])
    return at, ((total ^ (total >> np.uint64(31))) * PLACE_KEY[0])[at].view(np.int64)


def item_hashes(items: DataFrame) -> DataFrame:
    """(item_id, window, whole) for the template windows of ``items`` (item_id, text).

    An item without a window is hashed as a whole: ``whole`` is the number of
    its template words, or minus the number of its words as they stand. With too
    few words that are not placeholders, only the latter tells it apart."""

    def of_one(text: pa.Scalar) -> list[tuple[int, int]]:
        single = single_words(*text_buffer(pa.array([text.as_py()])))
        words = names_joined(single)
        found = [(int(w), 0) for w in windows(words)[1]]
        if found or not len(words.row):
            return found
        whole = [(single.row, single.literal, -1)]
        if (~words.slot).sum() >= LEAST_LITERAL:
            whole.append((words.row, words.template, 1))
        return [(int(runs(row, hashes, len(row))[1][0]), sign * len(row)) for row, hashes, sign in whole]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, *found) for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for found in of_one(text)]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()), strict=True)], ["item_id", "window", "whole"])

    return items.mapInArrow(cut, "item_id long, window long, whole int")


def window_marks(hashed: DataFrame) -> bytes:
    """A bit for the leading bits of each window in ``hashed``, 2 MB for any number of them."""
    marks = np.zeros(1 << MARK_BITS, bool)
    marks[hashed.select(F.shiftrightunsigned("window", 64 - MARK_BITS).cast("int").alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True
    return np.packbits(marks).tobytes()


def window_hashes(docs: DataFrame, marks: bytes, wholes: list[int]) -> DataFrame:
    """(row, window) for the template windows of ``docs`` (row, text) and
    the runs of the lengths ``wholes`` (see :func:`item_hashes`) with a bit in
    ``marks``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(np.frombuffer(marks, np.uint8)).view(bool)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            lo = 0
            while lo < len(batch):
                hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, side="right")) - 1)
                single = single_words(data, offsets[lo : hi + 1])
                words = names_joined(single)
                for whole in [0, *wholes]:
                    row = single.row if whole < 0 else words.row
                    at, found = runs(row, single.literal if whole < 0 else words.template, abs(whole)) if whole else windows(words)
                    keep = marked[found.view(np.uint64) >> np.uint64(64 - MARK_BITS)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(lo + row[at[keep]])), pa.array(found[keep])], ["row", "window"])
                lo = hi

    return docs.mapInArrow(cut, "row long, window long")


def aligned(a: Words, b: Words, lo: int, hi: int, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest chain of equal template words, in the order of both texts,
    of words ``lo`` to ``hi`` of a and those of b, at the given ``offsets``."""
    n = len(b.row)
    allowed = np.zeros(hi - lo + n, bool)
    allowed[offsets - lo + n - 1] = True
    equal = np.array([(a.template[lo:hi] == b.template[j]) & allowed[n - 1 - j : n - 1 - j + hi - lo] for j in range(n)])
    longest = np.zeros((n + 1, hi - lo + 1), np.int32)
    for j in range(n):
        longest[j + 1, 1:] = np.maximum.accumulate(np.maximum(longest[j, 1:], longest[j, :-1] + equal[j]))
    of_a, of_b, i, j = [], [], hi - lo, n
    while i and j and longest[j, i]:
        if equal[j - 1, i - 1] and longest[j, i] == longest[j - 1, i - 1] + 1:
            i, j = i - 1, j - 1
            of_a.append(lo + i)
            of_b.append(j)
        elif longest[j, i] == longest[j, i - 1]:
            i -= 1
        else:
            j -= 1
    return np.array(of_a, int), np.array(of_b, int)


def filled(a: Words, b: Words, of_a: np.ndarray, of_b: np.ndarray) -> tuple[float, float, int]:
    """Coverage, consistency and changed values of b's words laid beside those of a."""
    slots = b.slot[of_b]
    old, new = b.literal[of_b[slots]], a.literal[of_a[slots]]
    values = np.unique(old)
    steady = sum(len(np.unique(new[old == v])) == 1 for v in values)
    return len(of_b) / len(b.row), steady / len(values) if len(values) else 1.0, int((old != new).sum())


def counts(covered: float, consistent: float) -> bool:
    """True if a document with these figures holds the question."""
    return covered >= LEAST_COVERED and consistent >= LEAST_CONSISTENT


def compare_whole(document: Words, question: Words) -> tuple[float, float, int]:
    """Like :func:`compare`, for questions that are found only as a whole."""
    n = len(question.row)
    if n and np.isin(runs(document.row, document.literal, n)[1], runs(question.row, question.literal, n)[1]).any():
        return 1.0, 1.0, 0
    a, b = names_joined(document), names_joined(question)
    n, best = len(b.row), (0.0, 0.0, 0)
    if (~b.slot).sum() >= LEAST_LITERAL:
        at, found = runs(a.row, a.template, n)
        for start in at[np.isin(found, runs(b.row, b.template, n)[1])]:
            best = max(best, filled(a, b, start + np.arange(n), np.arange(n)), key=lambda f: f[:2])
    return best


def compare(document: str, question: str) -> tuple[float, float, int]:
    """How much of the question's template the document covers in one place,
    how consistently its placeholders were filled, and how many values changed.

    Words may have been put in or left out between the shared windows. A place
    has up to three times the question's words; any passage of twice its words
    lies whole in one. A question without windows must be there as a whole."""
    single = [single_words(*text_buffer(pa.array([t]))) for t in (document, question)]
    a, b = map(names_joined, single)
    (at_a, in_a), (at_b, in_b) = windows(a), windows(b)
    if not len(in_b):
        return compare_whole(*single)
    order = np.argsort(in_b, kind="stable")
    low, high = (np.searchsorted(in_b[order], in_a, side=side) for side in ("left", "right"))
    many = high - low
    if not many.sum():
        return 0.0, 0.0, 0
    of_a = np.repeat(at_a, many)
    of_b = at_b[order[np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]]
    n, best = len(b.row), (0.0, 0.0, 0)
    for place in np.unique(np.r_[of_a // n, of_a // n - 1, of_a // n - 2]):
        lo, hi = max(0, int(place) * n), min(len(a.row), (int(place) + 3) * n)
        inside = (of_a >= lo) & (of_a + WINDOW <= hi)
        if inside.any():
            found = filled(a, b, *aligned(a, b, lo, hi, np.unique(of_a[inside] - of_b[inside])))
            best = max(best, found, key=lambda f: (counts(*f[:2]), *f[:2]))
    return best


def row_name(docs: DataFrame) -> Column:
    """A number for the id and text of a row, as ids may be missing or shared by
    different texts."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def held_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(row, doc_id, item_id, covered, consistent, changed_values) for each row of
    ``docs`` that holds a benchmark item, with the row's :func:`row_name`."""
    items = checkpointed(benchmark.select("item_id", "text").filter("text IS NOT NULL"))
    hashed = checkpointed(item_hashes(items).distinct())
    wholes = [r.whole for r in hashed.filter("whole != 0").select("whole").distinct().collect()]
    docs = docs.select(row_name(docs).alias("row"), "doc_id", "text").filter("text IS NOT NULL")
    # Every window of a document is looked up: an edited question may share only one.
    met = window_hashes(docs.select("row", "text"), window_marks(hashed), wholes).join(small_side(hashed), "window")
    pairs = checkpointed(met.select("row", "item_id").distinct())

    @F.udf("struct<covered: double, consistent: double, changed_values: long>", useArrow=True)
    def laid_beside(document: str, question: str) -> tuple[float, float, int]:
        return compare(document, question)

    both = docs.join(small_side(pairs), "row").join(items.withColumnRenamed("text", "_question"), "item_id")
    found = both.select("row", "doc_id", "item_id", laid_beside("text", "_question").alias("_found")).select("row", "doc_id", "item_id", "_found.*")
    return found.filter((F.col("covered") >= LEAST_COVERED) & (F.col("consistent") >= LEAST_CONSISTENT))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered, consistent, changed_values) for each document
    that holds a benchmark item.

    Documents (doc_id, text) and items (item_id, text) without a text match
    nothing. A pair of ids is reported once, with the text that covers most of
    the item; all documents without an id count as one."""
    figures = F.max(F.struct("covered", "consistent", "changed_values")).alias("_most")
    return held_items(docs, benchmark).groupBy("doc_id", "item_id").agg(figures).select("doc_id", "item_id", "_most.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, whatever their ids."""
    found = checkpointed(held_items(docs, benchmark).select("row").distinct())
    return docs.join(small_side(found), row_name(docs) == found["row"], "left_anti")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return contaminated(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
