"""What conversations share from their start on, as a trie of their turns.

Chats that are sampled several times from one prompt, or branch off one
history, share their first turns. A model that reads a shared start once saves
those tokens; the trie says where and how much.

Equal conversations are collapsed first: one weighted sequence stands for all
of them, with the list of conversations that end there. Sequences that are the
start of another are told from leaves by an anti-join. Only then are prefixes
aggregated, once per distinct sequence.

A prefix is known by the sum of the hashes of its turns, each taken with its
position. Sums can be built up in blocks, so a conversation of any length and a
start that most conversations share are both spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.ranks import running_totals
from tally.session import checkpointed

# Rows that one block of a conversation or of a list of ids holds at most.
BLOCK_BITS = 10


def _block(number: str):
    return F.shiftright(F.col(number), BLOCK_BITS)


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), the prefix that ends with the turn, the one
    before it, and the bytes of the turn's text."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.octet_length(text).cast("long").alias("bytes"), *[F.xxhash64(F.lit(seed), role, text).alias(f"_turn{seed}") for seed in (1, 2)]
    )
    turns = running_totals(turns, ["conv_id"], _block("turn"), ["turn", "_turn1", "_turn2"], {"depth": F.lit(1)})
    placed = {f"_sum{seed}": F.xxhash64("depth", f"_turn{seed}").cast("decimal(20,0)") for seed in (1, 2)}
    summed = running_totals(turns, ["conv_id"], _block("depth"), ["depth"], placed)
    own = [F.col(name) - value for name, value in placed.items()]
    return summed.select("conv_id", "depth", _prefix("depth", "_sum1", "_sum2").alias("prefix"), _prefix(F.col("depth") - 1, *own).alias("before"), "bytes")


def _prefix(depth, first, second):
    return F.concat_ws(":", depth, first, second)


ROOT = "0:0:0"


def _digests(ids: DataFrame) -> DataFrame:
    """prefix and ends_sha256, the SHA-256 of its ``conv_id``s in ascending
    order with commas between them.

    The digest has to read a list from start to end. Ids are joined to text in
    blocks, and the blocks of a list pass through one task as a stream."""
    blocks = ids.groupBy("prefix", _block("conv_id").alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("part"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, schema = None, None, pa.schema([("prefix", pa.string()), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for prefix, part in zip(batch["prefix"].to_pylist(), batch["part"]):
                if prefix != current:
                    if state:
                        done.append({"prefix": current, "ends_sha256": state.hexdigest()})
                    current, state = prefix, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(part.as_py().encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"prefix": current, "ends_sha256": state.hexdigest()}], schema)

    return blocks.repartition("prefix").sortWithinPartitions("prefix", "block").select("prefix", "part").mapInArrow(digest, "prefix string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct start of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id)
    also names those without turns. Turns are ordered by turn, null first, then
    in a fixed order; a null role or text is empty; turns without a conv_id
    belong to no conversation. No conversations give no rows.

    conv_id is the smallest conversation with this start, parent_conv_id that
    of the start one turn shorter, n_convs how many have this start, n_children
    how many ways they go on, n_leaves how many distinct ends they reach that
    are the start of no other. saved_tokens, in UTF-8 bytes, is what reading
    every shared turn from here on only once saves. ends_sha256 is a digest of
    the conversations that end here."""
    rows = checkpointed(_with_prefixes(turns))
    ends = rows.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    if conversations is not None:
        every = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct()
        ends = every.join(ends, "conv_id", "left").withColumn("prefix", F.coalesce("prefix", F.lit(ROOT)))
    ends = checkpointed(ends)

    sequences = ends.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    inner = rows.select(F.col("before").alias("prefix")).distinct()
    leaves = sequences.join(inner, "prefix", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = checkpointed(sequences.join(leaves, "conv_id", "left").select("conv_id", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf")))

    start = sequences.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("prefix"), F.lit(None).cast("string").alias("before"), F.lit(0).cast("long").alias("bytes"))
    paths = checkpointed(start.unionByName(rows.join(sequences, "conv_id", "left_semi")).join(sequences, "conv_id"))

    # Every start is counted once, in the sequence of its smallest conversation.
    nodes = paths.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), ((F.sum("weight") - 1) * F.first("bytes")).alias("saved"))
    paths = paths.join(nodes.select("conv_id", "depth", "saved"), ["conv_id", "depth"], "left")
    paths = running_totals(paths, ["conv_id"], -_block("depth"), [F.desc("depth")], {"below": F.coalesce("saved", F.lit(0))})
    nodes = checkpointed(
        paths.groupBy("prefix").agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("before").alias("before"),
            F.sum("weight").alias("n_convs"),
            F.sum("leaf").alias("n_leaves"),
            F.sum("below").alias("saved_tokens"),
        )
    )
    children = nodes.filter("before IS NOT NULL").groupBy(F.col("before").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("prefix").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(children, "prefix", "left").join(_digests(ends), "prefix", "left").join(parents, "before", "left")
    return full.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
