"""Secrets in texts, also behind layers of encoding.

A text is scanned as it stands. Then a worklist unwraps what is encoded in it
(percent-encoding, Unicode escapes, base64 and zlib or gzip data), scans each
layer it finds and looks for further layers inside, until nothing new turns
up. Each character of a layer knows the span of the original text it came
from, so every finding is reported where it stands in the document.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote_to_bytes

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import table

KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ia:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
# Every secret and every further layer has as many ASCII characters in a row.
# Words that only look like base64 hardly ever decode to such data.
ASCII_RUN = re.compile(rb"[\x20-\x7e\r\n\t]{16}")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|(?:\\u[0-9A-Fa-f]{4})+|\\x([0-9A-Fa-f]{2})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# The same over single line ends, as encoders wrap their output.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++)+={0,2}")
# Any encoded run, as far as it may go on in the next piece.
RUN = re.compile(r"[A-Za-z0-9+/_%\\{}-]++(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_%\\{}-]++)*+\s*+")
PACKED = (b"\x1f\x8b", b"x\x01", b"x\x5e", b"x\x9c", b"x\xda")
# Packed bytes in percent-encoding or with backslashes. What needs no escape
# stands for itself, so the end is not marked; unpacking finds it.
PERCENT_PACKED = re.compile(r"(?i:%1f%8b|(?:x|%78)(?:%01|%5e|%9c|%da))[\w%.~/+-]*", re.ASCII)
ESCAPED_PACKED = re.compile(r"(?i:\\x1f\\x8b|(?:x|\\x78)(?:\\x01|\\x5e|\\x9c|\\xda))[\x20-\x7e]*")
ESCAPED_BYTE = re.compile(rb"\\(?:x([0-9A-Fa-f]{2})|([abfnrtv0\\'\"]))")
ESCAPED_NAMES = dict(zip(b"abfnrtv0\\'\"", b"\a\b\f\n\r\t\v\0\\'\""))

# Packed layers are inflated and scanned in pieces of so many bytes. A piece
# begins with the end of the one before: so many characters, or all of a run
# that may be encoded. Runs of over half a piece are read in parts and counted
# in ``unread_layers``.
PIECE = 1 << 23
OVERLAP = 1 << 16


@dataclass
class Layer:
    """A decoded text; character i came from starts[i] to ends[i] of the document.

    ``further`` is true for all pieces of a layer but the first, ``cut`` for
    the first that ends within an encoded run too long to be read whole."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    further: bool = False
    cut: bool = False


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of the secrets that stand in ``text`` itself."""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    return sorted(found + [(*m.span(), 2) for m in HEX.finditer(text)])


def _replaced(layer: Layer, parts: list[tuple[int, int, str]]) -> Layer:
    """The layer with the given spans replaced by their decoded text."""
    texts, starts, ends, at = [], [], [], 0
    for a, b, new in parts:
        texts += [layer.text[at:a], new]
        starts += [layer.starts[at:a], np.full(len(new), layer.starts[a])]
        ends += [layer.ends[at:a], np.full(len(new), layer.ends[b - 1])]
        at = b
    return Layer("".join([*texts, layer.text[at:]]), np.concatenate([*starts, layer.starts[at:]]), np.concatenate([*ends, layer.ends[at:]]))


def _unescaped(match: re.Match) -> str:
    if match[1] or match[2]:
        code = int(match[1] or match[2], 16)
        return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "\ufffd"
    units = bytes.fromhex(match[0].replace("\\u", ""))
    return units.decode("utf-16-be", errors="replace")


def _inflated(source: Iterator[bytes]) -> Iterator[bytes]:
    """Packed data decompressed, in pieces: all members that follow each other,
    and of damaged data what stands before the damage."""
    reader, data, piece = zlib.decompressobj(wbits=47), next(source, b""), bytearray()
    while True:
        try:
            # Small steps, as a step that meets damage returns nothing.
            new = reader.decompress(data, 1 << 16)
        except zlib.error:
            break
        data = reader.unconsumed_tail
        piece += new
        if len(piece) >= PIECE:
            yield bytes(piece)
            piece.clear()
        if reader.eof:
            data = reader.unused_data or next(source, b"")
            if not data.startswith(PACKED):
                break
            reader = zlib.decompressobj(wbits=47)
        elif not new and not data and not (data := next(source, b"")):
            break
    yield bytes(piece)


def _unpacked(source: Iterator[bytes]) -> Iterator[bytes]:
    """The data in pieces, decompressed until it is packed no more or until it
    unpacks to what was there before."""
    seen = set()
    while (first := next(source, b"")).startswith(PACKED) and first not in seen:
        seen.add(first)
        source = _inflated(chain([first], source))
    return chain([first], source)


def _pieces(data: bytes) -> Iterator[tuple[str, bool]]:
    """The text of packed data in overlapping pieces, and if a piece ends within
    an encoded run that is too long to be taken over into the next."""
    decoder, text = codecs.getincrementaldecoder("utf-8")(errors="replace"), ""
    for piece in _unpacked(iter([data])):
        text += decoder.decode(piece)
        if len(text) < PIECE:
            continue
        half, keep = len(text) // 2, len(text) - OVERLAP
        for m in RUN.finditer(text, half):
            if m.end() == len(text):
                keep = min(keep, m.start())
        yield text, keep == half
        text = text[keep if keep > half else -OVERLAP:]
    yield text + decoder.decode(b"", True), False


def base64_spans(text: str) -> Iterator[tuple[int, int]]:
    """Where base64 may stand: in one line, over all lines of a run, and over
    those of equal width with the line after them, as the run may begin with
    a word of the text before it."""
    yield from (m.span() for m in BASE64.finditer(text))
    for m in WRAPPED.finditer(text) if "\n" in text else ():
        yield m.span()
        lines = [(m.start() + w.start(), m.start() + w.end()) for w in re.finditer(r"\S+", m[0])]
        first = 0
        for n in range(1, len(lines)):
            if lines[n][1] - lines[n][0] != lines[first][1] - lines[first][0]:
                if first and n - first > 1 or n == len(lines) - 1 and first:
                    yield lines[first][0], lines[n][1]
                first = n
        if 0 < first < len(lines) - 1:
            yield lines[first][0], lines[-1][1]


def _coded_bytes(text: str) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, data) of what may be bytes written as text."""
    for m in PERCENT_PACKED.finditer(text) if "%" in text else ():
        yield *m.span(), unquote_to_bytes(m[0])
    for m in ESCAPED_PACKED.finditer(text) if "\\x" in text else ():
        yield *m.span(), ESCAPED_BYTE.sub(lambda e: bytes([int(e[1], 16) if e[1] else ESCAPED_NAMES[e[2][0]]]), m[0].encode())
    for a, b in base64_spans(text):
        body = "".join(text[a:b].split()).rstrip("=").translate({45: 43, 95: 47})
        # A single last character holds no whole byte.
        body = body[: len(body) - (len(body) % 4 == 1)]
        try:
            yield a, b, base64.b64decode(body + "=" * (-len(body) % 4))
        except binascii.Error:
            continue


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers directly inside a text, large packed ones in pieces."""
    if "%" in layer.text:
        coded = [(*m.span(), bytes.fromhex(m[0].replace("%", "")).decode(errors="replace")) for m in PERCENT.finditer(layer.text)]
        if coded:
            yield _replaced(layer, coded)
    if "\\" in layer.text:
        coded = [(*m.span(), _unescaped(m)) for m in ESCAPE.finditer(layer.text)]
        if coded:
            yield _replaced(layer, coded)
    for a, b, data in _coded_bytes(layer.text):
        packed = data.startswith(PACKED)
        further = told = False
        for inner, cut in _pieces(data) if packed else [(data.decode(errors="replace"), False)] if ASCII_RUN.search(data) else ():
            if inner:
                # All characters have the same place, which is stored once.
                yield Layer(inner, np.broadcast_to(layer.starts[a], len(inner)), np.broadcast_to(layer.ends[b - 1], len(inner)), further, cut and not told)
                further, told = True, told or cut


def scan(text: str | None) -> tuple[int, int, int, str, str, int, int]:
    """Counts of the base findings by kind, digest of the base spans, all
    spans, number of decoded layers, number of layers read only in parts."""
    text = text or ""
    base = find_secrets(text)
    found, seen, layers, unread = set(base), set(), 0, 0
    places = np.arange(len(text) + 1)
    # The layers inside one are read before the next, so few are held at a time.
    work = [unwrap(Layer(text, places[:-1], places[1:]))]
    while work:
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
            continue
        place = (hashlib.sha256(inner.text.encode(errors="surrogatepass")).digest(), int(inner.starts[0]), int(inner.ends[-1]))
        unread += inner.cut
        if place in seen or inner.text == text:
            continue
        seen.add(place)
        layers += not inner.further
        found |= {(int(inner.starts[a]), int(inner.ends[b - 1]), kind) for a, b, kind in find_secrets(inner.text)}
        work.append(unwrap(inner))
    listed = [",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], s[2], s[1]))) for spans in (base, found)]
    counts = [sum(k == kind for *_, k in base) for kind in range(3)]
    return (*counts, hashlib.sha256(listed[0].encode()).hexdigest(), listed[1], layers, unread)


FINDINGS = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, decoded_layers long, unread_layers long"


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the findings in every text (see :func:`scan`); a null text is empty.

    Spans are kind:start:end in code points, the end exclusive. Findings in
    decoded layers have the span of the encoded characters they come from."""
    names = [c.split()[0] for c in FINDINGS.split(", ")]
    look = F.udf(scan, f"struct<{FINDINGS.replace(' long', ': long').replace(' string', ': string')}>", useArrow=True)
    return docs.drop(*names).withColumn("_found", look(F.col(text))).select("*", "_found.*").drop("_found")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets in every document."""
    docs = scan_secrets(table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.drop("text")
