"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles;
texts that share most shingles have fingerprints that differ in few bits.
Fingerprints within a few bits of each other are found by multi-index hashing:
each is cut into segments, of which at least one must be almost equal, so it
is enough to look up the small Hamming ball around every segment and to
compare the whole fingerprints of what is found there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.common import table
from tally.llm.components import connected_components
from tally.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; 0 if it has no words.

    Only A-Z are lower-cased. A text with fewer words than a shingle is one
    shingle."""
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams), np.uint64)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``_simhash``; a null text counts as empty."""

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts], pa.int64())

    return docs.withColumn("_simhash", prints(F.col(text)))


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The pairs (a, b) of ids whose ``_simhash`` differ in ``max_bits`` or fewer.

    ``fingerprints`` (_id, _simhash) holds each fingerprint once. The 64 bits
    are cut into segments such that one of them differs in one bit at most.
    The table has every segment once; the probes are the segment itself and
    what setting any one of its zero bits gives (of two segments that differ
    in one bit, one side has the zero)."""
    segments = max_bits // 2 + 1
    edges = [64 * s // segments for s in range(segments + 1)]
    cuts = [(number, low, high - low) for number, (low, high) in enumerate(zip(edges, edges[1:], strict=False))]

    def part(low: int, width: int):
        moved = F.shiftrightunsigned("_simhash", low)
        return moved if width == 64 else moved.bitwiseAND(F.lit((1 << width) - 1))

    entries = [F.struct(F.lit(n).alias("segment"), part(low, width).alias("value")) for n, low, width in cuts]
    entry = fingerprints.select(F.col("_id").alias("a"), F.col("_simhash").alias("_of_a"), F.inline(F.array(*entries)))

    def ball(segment: int, low: int, width: int):
        value = part(low, width)
        bits = F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(width)])
        values = F.concat(F.array(value), F.transform(F.filter(bits, lambda b: value.bitwiseAND(b) == 0), lambda b: value.bitwiseOR(b)))
        return F.transform(values, lambda v: F.struct(F.lit(segment).alias("segment"), v.alias("value")))

    balls = F.concat(*[ball(*cut) for cut in cuts])
    probe = fingerprints.select(F.col("_id").alias("b"), F.col("_simhash").alias("_of_b"), F.inline(balls))
    met = entry.join(probe, ["segment", "value"]).filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("_of_a").bitwiseXOR(F.col("_of_b"))) <= max_bits))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def grouped_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(_simhash, _first, _group) for each fingerprint of ``prints`` (doc_id,
    _simhash): its smallest doc_id, if any, and its near-duplicate group.

    Fingerprints stand for themselves, as ids may be missing or repeated."""
    nodes = checkpointed(prints.groupBy("_simhash").agg(F.min("doc_id").alias("_first")))
    components = connected_components(close_pairs(nodes.select("_simhash", F.col("_simhash").alias("_id")), max_bits))
    return nodes.join(components, F.col("_simhash") == F.col("node"), "left").select("_simhash", "_first", F.coalesce("component", "_simhash").alias("_group"))


def near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    component_id is the smallest doc_id that can be reached over links of
    ``max_bits`` differing bits or fewer. Equal fingerprints are one node, so
    a text with very many copies costs no more than one without. Texts without
    words have fingerprint zero and are linked like any others. Rows without a
    doc_id link others too; a group of only such rows has no component_id."""
    prints = checkpointed(with_fingerprints(docs.select("doc_id", text), text, shingle_words).drop(text))
    groups = checkpointed(grouped_fingerprints(prints, max_bits))
    firsts = groups.groupBy("_group").agg(F.min("_first").alias("component_id"))
    labels = checkpointed(groups.join(firsts, "_group").select("_simhash", "component_id"))
    return prints.join(labels, "_simhash", "left").select("doc_id", F.lpad(F.lower(F.hex("_simhash")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: that of the smallest
    doc_id, or any if none has one. Rows that share a doc_id are told apart by
    their texts."""
    text = F.xxhash64("text")
    prints = checkpointed(with_fingerprints(docs.select("doc_id", "text", text.alias("_text"))).drop("text"))
    rows = checkpointed(prints.join(grouped_fingerprints(prints), "_simhash").select("_group", "doc_id", "_text"))
    ids = rows.groupBy("_group").agg(F.min("doc_id").alias("_kept_id"))
    firsts = rows.join(ids, "_group").filter(F.col("doc_id").eqNullSafe(F.col("_kept_id")))
    kept = firsts.groupBy("_group", "_kept_id").agg(F.min("_text").alias("_kept_text")).drop("_group")
    found = docs.withColumn("_text", text).join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text") == F.col("_kept_text")), "left_semi")
    number = F.row_number().over(Window.partitionBy("doc_id", "_text").orderBy("_text"))
    return found.withColumn("_number", number).filter("_number = 1").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, base_dir, "documents"))
