"""Every job over whole tables: its columns, one row per document or page, and
the pipeline from raw documents to shards. The odd tables hold nulls, repeated
rows and repeated ids."""

from __future__ import annotations

import hashlib
import zlib

import pytest

import corpus_pipeline
from tally.llm import decontamination, license_scan, mixing, near_duplicates, quality_classifier, quality_rules, secret_scan, sharding, warc
from tally.llm.common import table

JOBS = {
    "archives": (warc.archived_pages, "pages", "page_id payload_bytes payload_digest record_type refers_to"),
    "secrets": (secret_scan.document_secrets, "documents", "doc_id n_assign n_access n_hex base_sha256 spans"),
    "mixture": (mixing.document_mixture, "documents", "doc_id size source_size target taken"),
    "near-duplicates": (near_duplicates.document_near_duplicates, "documents", "doc_id fingerprint component_id"),
    "rules": (quality_rules.document_rules, "documents", "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
    "shards": (sharding.document_shards, "documents", "doc_id size text_crc32 law shard slot grown_shard"),
    "licenses": (license_scan.document_licenses, "documents", "doc_id n_words n_base first_word last_word base_labels labels score"),
    "quality": (quality_classifier.document_quality, "documents", "doc_id held_out score predicted"),
}


@pytest.mark.parametrize("name", JOBS)
def test_one_row_for_each_input_row(spark, odd_dir, name):
    job, source, columns = JOBS[name]
    key = columns.split()[0]
    rows = job(spark, odd_dir).collect()
    assert set(columns.split()) <= set(rows[0].asDict())
    texts = table(spark, odd_dir, source).collect()
    assert sorted(r[key] or -1 for r in rows) == sorted(r[key] or -1 for r in texts)
    by_id = {r[key]: r["html" if source == "pages" else "text"] or "" for r in texts}
    for r in rows:
        data = by_id[r[key]].encode()
        if name == "archives":
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        if name == "shards":
            assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        if name == "quality":
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5)
            assert data or r.predicted == 1


def test_pipeline(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    shards = corpus_pipeline.run(spark, small_dir)
    assert shards.columns[: len(docs.columns)] == docs.columns
    rows, known = shards.collect(), {r.doc_id: r.text for r in docs.collect()}
    assert rows and all(known[r.doc_id] == r.text for r in rows)
    assert {r.shard for r in rows} == set(range(corpus_pipeline.SHARDS))
    kept = {r.doc_id: r.text for r in rows}
    assert len(set(kept.values())) == len(kept)
    assert decontamination.contaminated(shards, table(spark, small_dir, "benchmark")).count() == 0
