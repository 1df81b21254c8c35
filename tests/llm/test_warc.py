"""Archives are written, read back and compared with the pages."""

from __future__ import annotations

import gzip
import hashlib
import re

from tally.llm import warc

LONG = "<p>" + "shared text " * 20 + "</p>"
# Made-up pages: copies, a null, an empty and a short repeated page, line ends
# and a page that quotes an archive record.
PAGES = [
    (7, "http://a.example/7", LONG), (3, "http://a.example/3", LONG), (9, None, LONG), (1, "http://a.example/1", None),
    (2, "http://b.example/x y\r\nz", ""), (4, "u", "short"), (5, "u", "short"),
    (6, "u", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 4), (8, "é", "é\n" * 60 + "\r\n\r\n"),
]


def archive(spark, tmp_path, rows):
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    return warc.resolve_revisits(warc.read_archives(spark, path))


def test_round_trip(spark, tmp_path):
    found = {r.page_id: r for r in archive(spark, tmp_path, PAGES).collect()}
    assert sorted(found) == list(range(1, 10))
    for page, _, html in PAGES:
        payload = (html or "").encode()
        assert bytes(found[page].payload) == payload
        assert found[page].payload_bytes == len(payload)
        assert found[page].payload_digest == hashlib.sha256(payload).hexdigest()
    assert {p: found[p].refers_to for p in found if found[p].record_type == "revisit"} == {7: 3, 9: 3}


def test_repeated_rows_stay(spark, tmp_path):
    rows = archive(spark, tmp_path, [(1, "u", LONG), (1, "u", LONG), (2, "u", LONG)]).collect()
    assert sorted((r.page_id, r.refers_to, r.payload_bytes) for r in rows if r.refers_to) == [(2, 1, len(LONG))]
    assert len(rows) == 3


def test_pages_without_an_id(spark, tmp_path):
    rows = archive(spark, tmp_path, [(None, "u", LONG), (5, "u", LONG), (None, "u", LONG * 2), (None, "u", LONG * 2)]).collect()
    found = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in rows)
    assert found == [(0, "response", 0, 2 * len(LONG)), (0, "response", 0, 2 * len(LONG)), (0, "revisit", 5, len(LONG)), (5, "response", 0, len(LONG))]


def test_every_record_has_the_required_headers(spark, tmp_path):
    archive(spark, tmp_path, [*PAGES, (None, "u", "x"), (None, "u", "y")])
    ids = []
    for file in (tmp_path / "archive").glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert version == "WARC/1.1" and fields["WARC-Type"] in ("response", "revisit")
            assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
            assert (fields["WARC-Type"] == "revisit") == ("WARC-Refers-To" in fields) == ("WARC-Profile" in fields)
            ids.append(fields["WARC-Record-ID"])
            size = int(fields["Content-Length"])
            assert rest[size : size + 4] == b"\r\n\r\n"
            data = rest[size + 4 :]
    assert len(set(ids)) == len(ids) == len(PAGES) + 2 and all(re.fullmatch(r"<urn:\w+:\S+>", i) for i in ids)


def test_no_pages(spark, tmp_path):
    assert archive(spark, tmp_path, []).count() == 0
