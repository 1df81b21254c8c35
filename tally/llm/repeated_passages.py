"""Remove every passage of a corpus that already stands earlier.

A suffix that shares its first ``LENGTH`` bytes with an earlier one is found
as in a suffix array that is built by refining buckets:

1. The first buckets hold suffixes with an equal ``GRAM`` bytes. Only sampled
   suffixes are shuffled: of each stretch of ``LENGTH`` bytes the one whose
   gram has the smallest hash. Equal stretches sample the same place, so a
   sample that is alone in its bucket rules out all stretches that chose it.
2. A bucket is refined by the identifiers of buckets at later offsets. The
   identifier at twice the depth follows from the identifiers at an offset and
   at that offset plus the depth, and so on up to the full length. Here an
   identifier is a hash, so it needs no numbering of all buckets.
3. A sample stands for some dozen stretches in a row, which are compared as a
   whole first. Only where neighbours in a bucket differ, at the edges of
   repeated passages, its stretches go on, ``BLOCK`` in a row. They form
   buckets by the bytes that all of them share, and those of mixed buckets are
   looked up one by one.

Rows that are equal in doc_id and text count as one document. Identifiers have
64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import table
from tally.session import new_run_dir

LENGTH = 100
GRAM = 32
BLOCK = 8
# Stretches of a text that are worked on at once, and rows sent on at once.
SEGMENT = 1 << 15
ROWS = 1 << 18

_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def identifiers(data: np.ndarray, depth: int) -> dict[int, np.ndarray]:
    """The identifiers of all strings of 1, 2, 4, ... up to ``depth`` bytes."""
    levels, size = {1: _BYTES[data]}, 1
    while 2 * size <= min(depth, len(data)):
        shorter = levels[size]
        levels[2 * size] = shorter[:-size] * _power(size) + shorter[size:]
        size *= 2
    return levels


def identifiers_at(levels: dict[int, np.ndarray], at: np.ndarray, length: int) -> np.ndarray:
    """The identifiers of the strings of ``length`` bytes that start at ``at``."""
    found = np.zeros(len(at), np.uint64)
    for size in sorted(levels, reverse=True):
        while size <= length:
            found = found * _power(size) + levels[size][at]
            at, length = at + size, length - size
    found = (found ^ (found >> np.uint64(32))) * _MIX
    return found ^ (found >> np.uint64(29))


def samples(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> Iterator[tuple[int, dict[int, np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """The sampled places of a text, a segment at a time: its offset and
    identifiers, and per sample its place and the first and last start of the
    stretches that chose it."""
    for offset in range(0, len(data) - length + 1, SEGMENT):
        part = data[offset : offset + SEGMENT + length - 1]
        levels = identifiers(part, length)
        ranks = (levels[gram] * _MIX) & np.uint64(0xFFFFFFFF00000000)
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        width, wanted = 1, length - gram + 1
        while width < wanted:
            step = min(width, wanted - width)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width += step
        chosen = (ranks & np.uint64(0xFFFFFFFF)).astype(np.int64)
        firsts = np.flatnonzero(np.diff(chosen, prepend=-1))
        lasts = np.append(firsts[1:], len(chosen)) - 1
        yield offset, levels, chosen[firsts], firsts, lasts


def _per_text(rows: DataFrame, look: Callable[..., Iterator[tuple[pa.Array, ...]]], columns: str) -> DataFrame:
    """Rows of doc_id, tie and the ``columns`` that ``look`` finds in a text."""
    names = ["doc_id", "tie", *[c.split()[0] for c in columns.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            whose = pa.array(np.repeat(np.arange(len(held)), [len(found[0]) for *_, found in held]))
            keys = [pa.array([row[k] for row in held], pa.int64()).take(whose) for k in (0, 1)]
            return pa.RecordBatch.from_arrays([*keys, *[pa.concat_arrays(column) for column in zip(*[found for *_, found in held])]], names)

        for batch in batches:
            more = [batch[name] for name in batch.schema.names[3:]]
            for row, (doc_id, tie, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["tie"].to_pylist(), batch["text"])):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                for found in look(data, *[column[row].values.to_numpy() for column in more]):
                    held.append((doc_id, tie, found))
                    size += len(found[0])
                    if size > ROWS:
                        yield flush()
                        held, size = [], 0
        if held:
            yield flush()

    return rows.mapInArrow(run, f"doc_id long, tie long, {columns}")


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _whole(levels: dict[int, np.ndarray], firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """The identifiers of overlapping stretches in a row."""
    return identifiers_at(levels, firsts, LENGTH) * _MIX + identifiers_at(levels, lasts, LENGTH) + (lasts - firsts).astype(np.uint64)


def _sampled(data: np.ndarray) -> Iterator[tuple[pa.Array, ...]]:
    for offset, levels, places, firsts, lasts in samples(data):
        yield tuple(map(_longs, (identifiers_at(levels, places, GRAM), _whole(levels, firsts, lasts), firsts + offset, lasts - firsts + 1)))


def _blocks(data: np.ndarray, opened: np.ndarray) -> Iterator[tuple[pa.Array, ...]]:
    """The stretches of the samples that start at ``opened``, in blocks that
    have the same distance to the sampled place in every text."""
    for offset, levels, places, firsts, lasts in samples(data):
        picked = np.isin(firsts + offset, opened)
        if not picked.any():
            continue
        counts = (lasts - firsts + 1)[picked]
        before = np.repeat(places[picked], counts)
        at = np.arange(counts.sum()) + np.repeat(firsts[picked] - np.cumsum(counts) + counts, counts)
        block = (before - at) // BLOCK
        starts = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(before, prepend=-1) != 0))
        ends = np.append(starts[1:], len(at))
        core = identifiers_at(levels, (before - BLOCK * block)[starts], LENGTH - BLOCK + 1)
        single = pa.ListArray.from_arrays(pa.array(np.append(starts, len(at)), pa.int32()), _longs(identifiers_at(levels, at, LENGTH)))
        yield _longs(core), _longs(_whole(levels, at[starts], at[ends - 1])), _longs(at[starts] + offset), _longs(ends - starts), single


def _place() -> Column:
    return F.struct("doc_id", "tie", "at")


class _Steps:
    """Written steps of one run. What a step is made from can be removed, and a
    side that is read back can be joined to a key with very many rows, which
    Spark then splits over tasks."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder, self.count = spark, new_run_dir(spark, "passages"), 0

    def keep(self, rows: DataFrame) -> DataFrame:
        self.count += 1
        rows.write.parquet(f"{self.folder}/{self.count}")
        return self.spark.read.parquet(f"{self.folder}/{self.count}")

    def remove(self, number: int) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def _again(steps: _Steps, rows: DataFrame, key: str) -> DataFrame:
    """Add ``again``: the key of the row also stands at an earlier place, and
    ``alike``: the rows with this key."""
    firsts = rows.groupBy(F.col(key).alias("_key")).agg(F.min(_place()).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    joined = rows.join(steps.keep(firsts.filter("_rows > 1")), F.col(key) == F.col("_key"), "left")
    added = {"again": F.coalesce(F.col("_first") < _place(), F.lit(False)), "alike": F.coalesce("_rows", F.lit(1))}
    return joined.withColumns(added).drop("_key", "_first", "_rows")


def _shared(steps: _Steps, rows: DataFrame) -> DataFrame:
    """The rows that are not alone in their bucket, and how many it has."""
    buckets = rows.groupBy(F.col("bucket").alias("_key")).agg(F.count(F.lit(1)).alias("together"))
    return rows.join(steps.keep(buckets.filter("together > 1")), F.col("bucket") == F.col("_key")).drop("_key", "bucket")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, tie and ``spans`` (start, end), in bytes and end exclusive: all
    stretches of ``docs`` (doc_id, tie, text as bytes) that stand earlier."""
    steps = _Steps(docs.sparkSession)

    def compared(rows: DataFrame, *more: str) -> DataFrame:
        """The rows that share a bucket, with ``again`` and ``opened``: the
        stretches of the row have to be looked at more closely."""
        before = steps.count
        shared = steps.keep(_shared(steps, steps.keep(rows)))
        # Rows with an equal whole share their bucket, so it is mixed if it has more.
        opened = (F.col("together") > F.col("alike")) & ~F.col("again")
        kept = [F.when(opened, F.col(c)).alias(c) for c in more]
        found = steps.keep(_again(steps, shared, "whole").select("doc_id", "tie", "at", "n", "again", opened.alias("opened"), *kept))
        for number in range(before + 1, steps.count):
            steps.remove(number)
        return found

    columns = "bucket long, whole long, at long, n long"
    sampled = compared(_per_text(docs, _sampled, columns))

    opened = sampled.filter("opened").groupBy(F.col("doc_id").alias("_id"), F.col("tie").alias("_tie")).agg(F.collect_list("at").alias("opened"))
    edged = docs.join(opened, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tie") == F.col("_tie"))).select("doc_id", "tie", "text", "opened")
    blocks = compared(_per_text(edged, _blocks, f"{columns}, single array<long>"), "single")

    single = blocks.filter("opened").select("doc_id", "tie", "at", F.posexplode("single").alias("_more", "stretch"))
    single = steps.keep(single.select("doc_id", "tie", (F.col("at") + F.col("_more")).alias("at"), F.lit(1).cast("long").alias("n"), "stretch"))

    found = [rows.filter("again").select("doc_id", "tie", F.struct(F.col("at").alias("start"), (F.col("at") + F.col("n") + LENGTH - 1).alias("end")).alias("span")) for rows in (sampled, blocks, _again(steps, single, "stretch"))]
    return steps.keep(found[0].union(found[1]).union(found[2]).groupBy("doc_id", "tie").agg(F.collect_list("span").alias("spans")))


def _cut(text: bytes | None, starts: list[int] | None, ends: list[int] | None) -> dict | None:
    if text is None:
        return None
    joined, kept, end = [], [], 0
    for start, stop in sorted(zip(starts, ends)):
        if joined and start <= end:
            end = joined[-1]["end"] = max(end, stop)
        else:
            kept.append(text[end:start])
            joined.append({"start": start, "end": stop})
            end = stop
    return {"removed": joined, "kept": b"".join([*kept, text[end:]])}


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``removed``, the maximal spans (start, end) of bytes that lie in a
    stretch of ``LENGTH`` bytes which also starts earlier, in a smaller doc_id
    or before in the same text, and ``kept``, the bytes that are left.

    Stretches are judged on the texts as given, not on what is left of them.
    Documents without a doc_id come first, and documents that share one are
    ordered by a hash of the text. Rows equal in both are one document and stay
    as they are towards each other. A null text is empty."""
    docs = docs.drop("removed", "kept")
    unclear = not docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty()
    rows = docs.withColumn("_tie", F.coalesce(F.xxhash64(text), F.lit(0)) if unclear else F.lit(0).cast("long"))
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    spark = docs.sparkSession
    before = spark.conf.get(CLEANUP)
    # Every step is written, so the shuffle files of finished steps can go.
    spark.conf.set(CLEANUP, "true")
    try:
        spans = repeated_spans(rows.select("doc_id", F.col("_tie").alias("tie"), data.alias("text"))).withColumnsRenamed({"doc_id": "_id", "tie": "_in", "spans": "_spans"})
    finally:
        spark.conf.set(CLEANUP, before)
    cut = F.udf(_cut, "struct<removed: array<struct<start: long, end: long>>, kept: binary>", useArrow=True)
    found = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_tie") == F.col("_in")), "left")
    # Only texts that lose something are cut. Their bytes are taken after the join,
    # so that it moves each text once.
    found = found.withColumn("_cut", cut(F.when(F.col("_spans").isNotNull(), data), "_spans.start", "_spans.end"))
    whole = F.expr("CAST(array() AS array<struct<start: bigint, end: bigint>>)")
    return found.select(*docs.columns, F.coalesce("_cut.removed", whole).alias("removed"), F.coalesce("_cut.kept", data).alias("kept"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands earlier, and a digest of the rest."""
    found = without_repeats(table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
