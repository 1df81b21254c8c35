"""WARC archives without repeated payloads.

A page whose payload another page already has is written as a short revisit
record that refers to the other page's response. The originals are found by
shuffling the record headers by payload digest; the archives are then written
with fresh headers, and reading them back joins every revisit to the response
it refers to.

Archives are written by Spark's text writer (the two line ends that close a
record are its separator), so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import table
from tally.session import checkpointed, new_run_dir

# Shorter payloads are cheaper to repeat than to refer to.
LEAST_SHARED_BYTES = 100
# Payload bytes a file should hold, as a reader takes a packed file as one value.
FILE_BYTES = 256 << 20
RECORDS_PER_FILE = 10_000
END = "\r\n\r\n"
PAGE_URN = "urn:page:"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD_COLUMNS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def with_originals(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes`` and ``refers_to``: of the
    pages with one payload of ``least_bytes`` or more, the smallest page_id;
    null for that page itself and for all shorter payloads.

    A page without an id may refer to others, but none to it. A null html is an
    empty payload. The digest is counted before the shuffle,
    and the join carries the length as a second key, so that a payload that
    very many pages share is split over tasks."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha2(html, 256).alias("payload_digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    headers = pages.filter(F.col("payload_bytes") >= least_bytes).select("payload_digest", "payload_bytes", "page_id")
    originals = headers.groupBy("payload_digest").agg(F.min("page_id").alias("_original"), F.first("payload_bytes").alias("payload_bytes"), F.count(F.lit(1)).alias("_pages"))
    shared = originals.filter("_pages > 1").drop("_pages")
    return pages.join(shared, ["payload_digest", "payload_bytes"], "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_original")), F.col("_original"))
    ).drop("_original")


def record(page: dict[str, Column]) -> Column:
    """The WARC record of a page as text, without its closing line ends."""
    revisit = page["refers_to"].isNotNull()
    record_id = F.coalesce(F.concat(F.lit(PAGE_URN), page["page_id"].cast("string")), F.concat(F.lit("urn:uuid:"), F.uuid()))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), page["html"]))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
        F.concat(F.lit("WARC-Date: "), now),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(page["url"], r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), page["payload_digest"]),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{PAGE_URN}"), page["refers_to"].cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as deduplicated, gzipped WARC files.

    Records are dated with the time of writing. A repeated row is written again."""
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    per_file = max(1, min(RECORDS_PER_FILE, int(FILE_BYTES / (mean + 1))))
    pages = with_originals(pages)
    text = record({name: F.col(name) for name in pages.columns})
    pages.select(text.alias("value")).write.option("maxRecordsPerFile", per_file).text(path, compression="gzip", lineSep=END)


def _page_of(record_id: str) -> int | None:
    name = record_id.strip("<>")
    return int(name.removeprefix(PAGE_URN)) if name.startswith(PAGE_URN) else None


def parse_records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one WARC file, one at a time."""
    while line := archive.readline():
        if not line.strip():
            continue
        head = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = archive.read(int(head["content-length"]))
        kept = head["warc-type"] == "response"
        payload = block[block.index(b"\r\n\r\n") + 4 :] if kept else None
        yield {
            "page_id": _page_of(head["warc-record-id"]),
            "refers_to": _page_of(head.get("warc-refers-to", "")),
            "url": head["warc-target-uri"],
            "record_type": head["warc-type"],
            "payload_digest": hashlib.sha256(payload).hexdigest() if kept else head["warc-payload-digest"].removeprefix("sha256:"),
            "payload_bytes": len(payload) if kept else None,
            "payload": payload,
        }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files below ``path``.

    The digest of a response is taken from its payload. A revisit has no
    payload of its own; see :func:`resolve_revisits`."""
    names = [c.split()[0] for c in RECORD_COLUMNS.split(", ") if payloads or not c.startswith("payload ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for found in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    rows.append({n: found[n] for n in names})
                    held += found["payload_bytes"] or 0
                    if len(rows) == 1000 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(c for c in RECORD_COLUMNS.split(", ") if c.split()[0] in names))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the payload length (and payload, if read) of the
    response that it refers to.

    Responses are made unique by digest and joined by digest and page, so a
    response that very many records refer to is split over tasks."""
    shared = [c for c in ("payload_bytes", "payload") if c in records.columns]
    originals = records.filter("record_type = 'response'").groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"), *[F.first(c).alias(f"_{c}") for c in shared]
    )
    joined = records.join(originals, ["payload_digest", "refers_to"], "left")
    return joined.select(*[F.coalesce(c, f"_{c}").alias(c) if c in shared else c for c in records.columns])


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold for each of them."""
    path = new_run_dir(spark, "warc")
    write_archives(table(spark, base_dir, "pages"), path)
    records = checkpointed(read_archives(spark, path, payloads=False))
    return resolve_revisits(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
