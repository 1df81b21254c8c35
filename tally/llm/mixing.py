"""Copies of documents such that each source fills its share of a mixture.

A document of a source that must shrink or grow to the share t/s of its size
is wanted t/s times, which is not a whole number. Pivotal rounding makes it
one: two documents with fractional parts pass mass (words) to each other, at
random but fairly, until one of them is whole. The other goes on to the next
document. The words of a source thus stay at the target all the way, and at
most one document's fraction is left at the end, which is rounded off.

The walk is a reduction tree: documents meet in small groups, each group
leaves one document with a fraction, and these meet in groups again. The
longest go first, so that a short one is likely to be left at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.common import WORD, small_side, table, unit_hash
from tally.session import checkpointed

SEED = 23
GROUP = 64
WEIGHTS = (5.0, 2.0, 1.0)
ITEM = "struct<size: double, id: bigint, part: double>"
DECIDED = "array<struct<id: bigint, part: int>>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size).

    The sources, in order of their names and null last, have the weights in
    turn and share ``share`` times the sum of all sizes. None gets more than
    ``most`` times its own size; what is over goes to the others by weight.
    Filling all sources at one speed per weight, those with the smallest
    size per weight are full first: the level is where the rest runs out."""
    everyone = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sizes = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    sizes = sizes.withColumns({"_full": F.col("source_size") * most, "_goal": F.sum("source_size").over(everyone) * share})
    by_level = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("_full").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    sizes = sizes.withColumn("_level", (F.col("_goal") - filled) / open_weight)
    reached = F.when(F.col("_level") * F.col("_weight") <= F.col("_full"), F.col("_level"))
    level = F.coalesce(F.max(reached).over(everyone), F.lit(float("inf")))
    return sizes.withColumn("_level", level).select("source", "source_size", F.least("_full", F.col("_level") * F.col("_weight")).alias("target"))


def _walk(seed: int) -> Column:
    """Round the documents of ``_items`` in order; gives the one left with a
    fraction as ``held`` and the others, now 0 or 1, as ``decided``."""

    def meet(state: Column, new: Column) -> Column:
        held = state["held"]
        # Words that may pass before one of the two is whole.
        to_held = F.least((1 - held["part"]) * held["size"], new["part"] * new["size"])
        to_new = F.least(held["part"] * held["size"], (1 - new["part"]) * new["size"])
        up = unit_hash(seed, held["id"], new["id"]) * (to_held + to_new) < to_new
        held_whole = F.when(up, (1 - held["part"]) * held["size"] <= to_held).otherwise(held["part"] * held["size"] <= to_new)

        def item(which: Column, part: Column) -> Column:
            return F.struct(which["size"].alias("size"), which["id"].alias("id"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"))

        stays = F.when(held_whole, item(new, new["part"] + F.when(up, -to_held).otherwise(to_new) / new["size"])).otherwise(
            item(held, held["part"] + F.when(up, to_held).otherwise(-to_new) / held["size"])
        )
        # A held document becomes 1 when it gained, a new one when it gained.
        leaves = F.struct(F.when(held_whole, held["id"]).otherwise(new["id"]).alias("id"), F.when(held_whole == up, 1).otherwise(0).alias("part"))
        return F.struct(stays.alias("held"), F.concat(state["decided"], F.array(leaves)).alias("decided"))

    start = F.struct(F.get("_items", F.lit(0)).cast(ITEM).alias("held"), F.array().cast(DECIDED).alias("decided"))
    return F.aggregate(F.slice("_items", F.lit(2), F.size("_items")), start, lambda s, x: meet(s, x).cast(f"struct<held: {ITEM}, decided: {DECIDED}>"))


def pivotal_rounding(items: DataFrame, group: list[str], seed: int = SEED) -> DataFrame:
    """Round ``part`` (between 0 and 1) of ``items`` (group columns, id, size
    above 0, part) to 0 or 1, keeping each group's sum of size x part up to
    one item. Gives (group columns, id, part); row order does not matter."""
    rows = items.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    rows = checkpointed(rows.select(*[F.col(g).alias(f"_g_{g}") for g in group], "_rows"))
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group])
    parts = F.ceil(F.col("_rows") / GROUP)
    left = items.join(small_side(rows), same).select(*group, F.floor(unit_hash(seed, F.col("id")) * parts).alias("_part"), F.struct(F.col("size").cast("double").alias("size"), F.col("id").cast("bigint").alias("id"), "part").alias("_item"))
    widest = rows.agg(F.max(parts)).first()[0] or 0
    decided = []
    while widest:
        walked = left.groupBy(*group, "_part").agg(F.sort_array(F.collect_list("_item"), asc=False).alias("_items")).withColumn("_walk", _walk(seed))
        walked = checkpointed(walked.select(*group, "_part", "_walk.held", "_walk.decided"))
        decided.append(walked.select(*group, F.inline("decided")))
        left = walked.select(*group, F.floor(F.col("_part") / GROUP).alias("_part"), F.col("held").alias("_item"))
        widest = -(-widest // GROUP) if widest > 1 else 0
    # The last one has nobody to pass its mass to and goes to the nearer side.
    last = left.select(*group, "_item.id", (F.col("_item.part") >= 0.5).cast("int").alias("part"))
    return reduce(DataFrame.unionByName, decided, last)


def row_name(docs: DataFrame) -> Column:
    """A number that only equal documents share."""
    return F.xxhash64(docs["doc_id"], docs["source"].isNull(), docs["source"], docs["text"])


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(row, doc_id, source, size, source_size, target, copies) for each row of
    ``docs``, with its :func:`row_name`.

    ``copies`` is how often the mixture takes the document: the whole part of
    target / source size, and one more where the rounding gives it. Size is
    the number of words. Repeated rows are numbered and rounded like different
    ones; documents without words are rounded on their own, as they have no
    mass to pass. Reruns give the same copies."""
    words = docs.select(row_name(docs).alias("row"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    number = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    words = checkpointed(words.select("*", F.xxhash64("row", number).alias("_id")))
    targets = checkpointed(source_targets(words.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumnRenamed("source", "_source"))
    wanted = words.join(small_side(targets), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    wanted = wanted.withColumn("_copies", F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0)))
    wanted = wanted.withColumns({"_whole": F.floor("_copies"), "part": F.col("_copies") - F.floor("_copies")})
    items = wanted.filter("size > 0 AND part > 0").select("source", F.col("_id").alias("id"), "size", "part")
    rounded = pivotal_rounding(items, ["source"], seed).select("id", F.col("part").alias("_one"))
    alone = F.when(F.col("size") == 0, (unit_hash(seed, F.col("_id")) < F.col("part")).cast("int")).otherwise(0)
    found = wanted.join(rounded, F.col("_id") == F.col("id"), "left")
    return found.select("row", "doc_id", "source", "size", "source_size", "target", (F.col("_whole") + F.coalesce("_one", alone)).cast("int").alias("copies"))


def repeat_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixture`` takes it.

    Equal rows share their copies out evenly."""
    copies = mixture.groupBy(F.col("row").alias("_row")).agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows")).filter("_copies > 0")
    # A merge join leaves equal rows together, so numbering them moves no text again.
    joined = docs.withColumn("_row", row_name(docs)).join(copies.hint("merge"), "_row")
    place = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    joined = joined.withColumn("_own", F.floor(F.col("_copies") / F.col("_rows")) + (place <= F.col("_copies") % F.col("_rows")).cast("int"))
    taken = joined.filter("_own > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_own").cast("int"))))
    return taken.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mixture of all sources takes."""
    mixture = mix(table(spark, base_dir, "documents"))
    return mixture.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
