"""A small convolutional network over UTF-8 bytes, in numpy.

The filters see one-hot bytes, so a filter of width w is a table of w x 256
weights. Every filter is max-pooled over a chunk of fixed length and one
linear layer turns the pooled values into class scores. Chunks overlap by the
widest filter less one byte: together they cover a whole text, and no byte
sequence is missed at a chunk border.

Training runs on the driver over a bounded set of chunks. Scoring runs inside
Spark tasks, straight on the Arrow buffers of a text column, in blocks of
chunks, so its memory does not depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 13


def softmax(logits: np.ndarray) -> np.ndarray:
    high = np.exp(logits - logits.max(axis=1, keepdims=True))
    return high / high.sum(axis=1, keepdims=True)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows.

    A null row has no bytes."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


@dataclass
class ByteConvNet:
    """``widths`` are even: scoring looks up two bytes at a time."""

    classes: int
    widths: tuple[int, ...] = (2, 4)
    filters: int = 16
    length: int = 256
    seed: int = 7
    tables: list[np.ndarray] = field(default_factory=list)
    _pairs: list[list[np.ndarray]] | None = None

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.tables = [rng.normal(0, 0.3, (w, 256, self.filters)).astype(np.float32) for w in self.widths]
        pooled = len(self.widths) * self.filters
        self.out = rng.normal(0, 0.1, (pooled, self.classes)).astype(np.float32)
        self.bias = np.zeros(self.classes, np.float32)

    # chunks

    def chunk_counts(self, lengths: np.ndarray) -> np.ndarray:
        """Chunks of each text; an empty text has one chunk of zero bytes."""
        overlap = max(self.widths) - 1
        return np.maximum(1, -(-(lengths - overlap) // (self.length - overlap)))

    def chunk_blocks(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of (row of each chunk, chunk bytes), padded with zero bytes."""
        counts = self.chunk_counts(np.diff(offsets))
        first = np.concatenate([[0], np.cumsum(counts)])
        step, size = self.length - max(self.widths) + 1, max(1, BLOCK_BYTES // self.length)
        for lo in range(0, int(first[-1]), size):
            chunk = np.arange(lo, min(lo + size, int(first[-1])))
            row = np.searchsorted(first, chunk, side="right") - 1
            at = (offsets[row] + (chunk - first[row]) * step)[:, None] + np.arange(self.length)
            inside = at < offsets[row + 1][:, None]
            yield row, np.where(inside, data.take(at, mode="clip"), 0) if len(data) else np.zeros(at.shape, np.uint8)

    # scoring

    def _pair_tables(self) -> list[list[np.ndarray]]:
        if self._pairs is None:
            self._pairs = [[(t[j][:, None] + t[j + 1][None]).reshape(65536, -1) for j in range(0, len(t), 2)] for t in self.tables]
        return self._pairs

    def scores(self, chunks: np.ndarray) -> np.ndarray:
        """Class scores (logits) of each chunk."""
        code = chunks[:, :-1].astype(np.intp) * 256 + chunks[:, 1:]
        pooled = []
        for width, tables in zip(self.widths, self._pair_tables(), strict=True):
            places = self.length - width + 1
            value = tables[0].take(code[:, :places], axis=0, mode="clip")
            for j, table in enumerate(tables[1:], 1):
                value += table.take(code[:, 2 * j : 2 * j + places], axis=0, mode="clip")
            pooled.append(value.max(axis=1))
        return np.maximum(np.concatenate(pooled, axis=1), 0) @ self.out + self.bias

    def mean_over_chunks(self, texts: pa.Array, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """For each text, the mean of ``of(scores)`` over all of its chunks."""
        data, offsets = text_buffer(texts)
        total = np.zeros((len(texts), self.classes))
        for row, chunks in self.chunk_blocks(data, offsets):
            np.add.at(total, row, of(self.scores(chunks)))
        return total / self.chunk_counts(np.diff(offsets))[:, None]

    # training

    def fit(self, chunks: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> ByteConvNet:
        """Minimise the softmax cross-entropy with Adam; classes weigh alike."""
        rng = np.random.default_rng(self.seed)
        share = np.bincount(labels, minlength=self.classes) / max(1, len(labels))
        weight = (1 / np.maximum(share, 1e-9) / max(1, np.count_nonzero(share)))[labels].astype(np.float32)
        params = [*self.tables, self.out, self.bias]
        mean, var, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for epoch in range(epochs):
            order = rng.permutation(len(chunks))
            for lo in range(0, len(order), batch):
                pick = order[lo : lo + batch]
                step += 1
                speed = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for p, g, m, v in zip(params, self._gradients(chunks[pick], labels[pick], weight[pick]), mean, var, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= speed * m / (np.sqrt(v) + 1e-8)
        self._pairs = None
        return self

    def _gradients(self, x: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        rows, peaks, pooled = np.arange(len(x)), [], []
        for width, table in zip(self.widths, self.tables, strict=True):
            places = self.length - width + 1
            value = sum(table[j].take(x[:, j : j + places], axis=0) for j in range(width))
            peaks.append(value.argmax(axis=1))
            pooled.append(value.max(axis=1))
        hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
        logits = hidden @ self.out + self.bias
        wrong = softmax(logits)
        wrong[rows, labels] -= 1
        wrong *= weight[:, None] / len(x)
        back = (wrong @ self.out.T) * (hidden > 0)
        found = []
        for k, (width, table) in enumerate(zip(self.widths, self.tables, strict=True)):
            grad, part = np.zeros_like(table), back[:, k * self.filters : (k + 1) * self.filters]
            for j in range(width):
                np.add.at(grad[j], (x[rows[:, None], peaks[k] + j], np.arange(self.filters)), part)
            found.append(grad)
        return [*found, hidden.T @ wrong, wrong.sum(axis=0)]


def train_on(sample: DataFrame, text: str, label: str, chunks_per_text: int = 4) -> tuple[ByteConvNet, list]:
    """Fit a network on a bounded sample of labelled texts.

    The tasks cut the texts, so the driver gets at most ``chunks_per_text``
    chunks of each, spread evenly over the text. Returns the network and its
    labels in the order of its classes."""
    shape = ByteConvNet(classes=1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            counts, seen = shape.chunk_counts(np.diff(offsets)), np.zeros(len(batch), int)
            for row, chunks in shape.chunk_blocks(data, offsets):
                first = np.searchsorted(row, row)
                place = seen[row] + np.arange(len(row)) - first
                np.add.at(seen, row, 1)
                keep = (place * chunks_per_text) % np.maximum(counts[row], chunks_per_text) < chunks_per_text
                yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(row[keep])), pa.array([c.tobytes() for c in chunks[keep]], pa.binary())], ["label", "chunk"])

    kind = sample.schema[label].dataType.simpleString()
    rows = sorted((r.label, bytes(r.chunk)) for r in sample.select(text, label).mapInArrow(cut, f"label {kind}, chunk binary").collect())
    labels = sorted({r[0] for r in rows})
    net = ByteConvNet(classes=max(1, len(labels)))
    if len(labels) > 1:
        net.fit(np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(len(rows), -1), np.array([labels.index(r[0]) for r in rows]))
    return net, labels
