"""The byte networks: coverage of whole texts and accuracy on unseen texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tally.llm import language_id, quality_classifier
from tally.llm.byte_cnn import ByteConvNet, text_buffer
from tests.llm.helpers import documents, prose


def test_chunks_cover_every_sequence():
    net = ByteConvNet(classes=2, length=32)
    texts = [None, "", "abc", prose(1, 40), "é" * 500, prose(2, 3000)]
    seen: dict[int, set] = {n: set() for n in range(len(texts))}
    for row, chunks in net.chunk_blocks(*text_buffer(pa.array(texts))):
        for n, chunk in zip(row, chunks, strict=True):
            seen[n] |= {bytes(chunk[i : i + 4]) for i in range(29)}
    for n, text in enumerate(texts):
        data = (text or "").encode()
        assert {data[i : i + 4] for i in range(len(data) - 3)} <= seen[n]


def test_pair_tables_score_like_single_bytes():
    net, x = ByteConvNet(classes=3, length=40), np.random.default_rng(0).integers(0, 256, (5, 40)).astype(np.uint8)
    pooled = [sum(t[j][x[:, j : 40 - w + 1 + j]] for j in range(w)).max(axis=1) for w, t in zip(net.widths, net.tables, strict=True)]
    assert np.allclose(net.scores(x), np.maximum(np.concatenate(pooled, axis=1), 0) @ net.out + net.bias, atol=1e-4)


def test_language_of_unseen_texts(spark, data_root):
    rows = language_id.document_languages(spark, os.path.join(data_root, "sf0.01"))
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right = rows.filter("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts(spark):
    docs = documents(spark, {n: prose(n, 50) for n in range(20)} | {50: None, 51: "", 52: "12 + 34", 53: "ß"})
    learned = docs.filter("doc_id < 20").withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "x").otherwise("y"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, *language_id.train(learned)).collect()}
    assert found[50] == found[51] == found[52] == ("und", 0.0)
    assert found[53][0] in ("x", "y") and 0 <= found[53][1] <= 1
    nothing = language_id.identify(docs, *language_id.train(learned.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    assert language_id.identify(docs.limit(0), *language_id.train(learned)).count() == 0


def test_quality_of_unseen_texts(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rows = quality_classifier.document_quality(spark, base)
    truth = spark.read.parquet(os.path.join(base, "labels.parquet"))
    right = rows.filter("held_out").join(truth, "doc_id").groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    assert all(share > 0.97 for _, share in right.collect())


def test_quality_of_odd_texts(spark):
    docs = documents(spark, {n: prose(n, 50) if n % 2 else "$$$ " * n for n in range(1, 40)} | {50: None, 51: "", 52: "x"})
    labels = spark.createDataFrame([(n, n % 2) for n in range(1, 40)] + [(1, 1), (2, None), (99, 0), (50, 0)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs.withColumnRenamed("n_chars", "score"), *quality_classifier.train(docs, labels))
    found = {r.doc_id: r for r in scored.collect()}
    assert found[50].score == found[51].score < 0.5 and found[50].predicted == 0
    assert all(found[n].predicted == n % 2 for n in range(1, 40))
    assert quality_classifier.score_quality(docs, *quality_classifier.train(docs, labels.limit(0))).filter("predicted = 1").count() == 42
    praised = quality_classifier.train(docs, labels.filter("doc_id != 50").union(spark.createDataFrame([(51, 1)], labels.schema)))
    assert {r.predicted for r in quality_classifier.score_quality(docs, *praised).filter("doc_id IN (50, 51)").collect()} == {1}
