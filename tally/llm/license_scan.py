"""License notices in texts.

Two ways of finding them: phrases whose words stand one after the other, and
an exact set-similarity join that finds every text block holding most words of
a license template, whatever stands between them. Blocks are as long as the
template asks for, so its words count only where they stand together. The join
orders tokens by how rare they are in the corpus. A block that holds enough of a template must
hold one of the template's rarest tokens (prefix), enough template tokens at
all (length), and enough of them after the first common one (position), so
only few blocks are compared word by word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import table
from tally.session import checkpointed

# Words are made of ASCII letters and digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Sentences by which the licenses are usually granted. Notices of the LGPL and
# AGPL hold nearly all words of the GPL's, so they get its label as well.
TEMPLATES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "this work is licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under the creative commons attribution noncommercial international license": "cc-by-nc",
    "subject to the terms of the mozilla public license": "mpl-2",
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
THRESHOLD = 0.85


def lowered(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrase_places(text: Column, words: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Array of (start, label): the word index of each place where a phrase's
    words stand consecutively. ``words`` are those of the lowered ``text``; they
    are searched only if the text matches a phrase."""
    patterns = "|".join(BETWEEN.join(phrase.split()) for phrase in phrases)

    def starts(phrase: str, label: str) -> Column:
        wanted = phrase.split()
        first = F.filter(F.transform(words, lambda w, i: F.when(w == wanted[0], i)), lambda i: i.isNotNull())
        whole = F.filter(first, lambda i: F.slice(words, i + 1, len(wanted)) == F.array(*map(F.lit, wanted)))
        return F.transform(whole, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

    found = F.concat(*[starts(p, label) for p, label in phrases.items()])
    return F.when(text.rlike(f"(?i)(?:{patterns})"), found).otherwise(F.array().cast("array<struct<start: long, label: string>>"))


def needed_words(template: str, threshold: float) -> int:
    """How many of a template's distinct words a block must hold."""
    return math.ceil(threshold * len(set(template.split())) - 1e-9)


def prefix_table(spark: SparkSession, templates: dict[str, str], threshold: float, rank: dict[str, int]) -> DataFrame:
    """The rarest words of each template, by rank, as rows to join with.

    A block that lacks all of them lacks too many words of the template."""
    rows = []
    for template, label in templates.items():
        words, needed = sorted(rank[w] for w in set(template.split())), needed_words(template, threshold)
        for place, word in enumerate(words[: len(words) - needed + 1]):
            values = {"length": F.lit(len(template.split())), "label": F.lit(label), "template": F.array(*map(F.lit, words)), "needed": F.lit(needed), "place": F.lit(place), "word": F.lit(word)}
            rows.append(F.struct(*[v.alias(k) for k, v in values.items()]))
    return spark.range(1).select(F.inline(F.array(*rows)))


def held_words(words: Column, templates: dict[str, str]) -> Column:
    """Those of ``words`` that stand in any template, each once."""
    return F.array_intersect(words, F.array(*map(F.lit, sorted({w for t in templates for w in t.split()}))))


def reached_lengths(words: Column, templates: dict[str, str], threshold: float) -> Column:
    """The lengths of the templates of which ``words`` hold enough.

    What a whole text lacks, its blocks lack too, so most texts are not cut."""

    def of(held: Column) -> Column:
        enough = [
            F.when(F.size(F.array_intersect(held, F.array(*map(F.lit, sorted(set(t.split())))))) >= needed_words(t, threshold), len(t.split())) for t in templates
        ]
        return F.array_distinct(F.array_compact(F.array(*enough)))

    # The outer function binds the held words to a name, so they are looked up once.
    return F.get(F.transform(F.array(held_words(words, templates)), of), F.lit(0))


def similar_blocks(texts: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """(row, label, containment) for every block of ``texts`` (row, words, lengths)
    that holds at least ``threshold`` of a template's distinct words.

    ``lengths`` are the :func:`reached_lengths` of the words. For a template of n
    words, blocks of 3n words start at every n-th word, whatever the line ends:
    notices are usually wrapped. Any passage of 2n words lies whole in one."""
    vocabulary = sorted({w for words in templates for w in words.split()})
    each = texts.select("row", "words", F.explode("lengths").alias("length"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 2 * F.col("length") - 1, F.lit(0)), F.col("length"))
    cut = F.transform(starts, lambda i: held_words(F.slice("words", i + 1, 3 * F.col("length")), templates))
    blocks = each.select("row", "length", F.explode(cut).alias("words"))
    # Length: a block with fewer of the templates' words reaches no template.
    blocks = checkpointed(blocks.filter(F.size("words") >= min(needed_words(words, threshold) for words in templates)))

    # One count for each word of the templates comes to the driver.
    counts = dict(blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    prefixes = prefix_table(texts.sparkSession, templates, threshold, {w: n for n, w in enumerate(order, 1)})

    rarest_first = F.array_sort(F.transform("words", lambda w: F.array_position(F.array(*map(F.lit, order)), w).cast("int")))
    met = blocks.select("row", "length", rarest_first.alias("held")).select("*", F.posexplode("held").alias("at", "word"))
    met = met.join(F.broadcast(prefixes), ["length", "word"])
    # Position: what can be common before and after this word must suffice.
    most = F.least("at", "place") + F.least(F.size("held") - F.col("at"), F.size("template") - F.col("place"))
    common = F.size(F.array_intersect("held", "template"))
    met = met.filter(most >= F.col("needed")).filter(common >= F.col("needed"))
    return met.select("row", "label", (common / F.size("template")).alias("containment"))


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """The license notices in each row of ``docs`` (doc_id, text).

    ``labels`` has those of the phrases and of the similarity join, ``score``
    is 1 where a phrase stands and otherwise the largest containment. A null
    text is empty. Rows are told apart by a number of their own, so ids may be
    missing or repeated. Every text is cut into words once."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = texts.select("doc_id", "text", F.regexp_extract_all(lowered(F.col("text")), F.lit(WORD), 0).alias("words"))
    found = cut.select("doc_id", F.size("words").cast("long").alias("n_words"), phrase_places(F.col("text"), F.col("words")).alias("_places"), reached_lengths(F.col("words"), templates, THRESHOLD).alias("lengths"), "words")
    kept = F.when(F.size("lengths") > 0, F.col("words")).alias("words")
    base = checkpointed(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", "_places", "lengths", kept))
    similar = similar_blocks(base.filter("words IS NOT NULL").select("row", "words", "lengths"), templates)
    similar = similar.groupBy(F.col("row").alias("_row")).agg(F.collect_set("label").alias("_similar"), F.max("containment").alias("_containment"))
    found = base.drop("words", "lengths").join(similar, F.col("row") == F.col("_row"), "left")
    own, starts = F.col("_places.label"), F.col("_places.start")
    return found.select(
        "doc_id",
        "n_words",
        F.size("_places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(own)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(own, F.coalesce("_similar", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("_places") > 0, 1.0).otherwise(F.coalesce("_containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license notices of every document."""
    return scan_licenses(table(spark, base_dir, "documents"))
