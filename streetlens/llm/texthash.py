"""Words, lines and their hashes, computed for many texts at a time.

Texts arrive as Arrow string columns. They are taken in small
blocks, so memory does not follow the number of rows in a batch, and every
step is a numpy pass over the block's UTF-8 bytes. A word is a run of bytes
other than space and the control characters tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18
BATCH_BYTES = 8 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def bounded_batches() -> None:
    """Let Spark hand texts to Python in batches bounded by bytes. Texts range
    from a line to a book, so a number of rows bounds nothing."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_udf(kind: str) -> Callable:
    """``arrow_udf`` for functions of texts, which a filter on the result does not run again."""
    bounded_batches()
    return lambda function: F.arrow_udf(kind)(function).asNondeterministic()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def run_hash(values: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of 64-bit values; equal runs give equal hashes, wherever they start."""
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=prefix[1:])
    value = (prefix[after] - prefix[first]) * _powers_of(_BASE_INVERSE, len(values) + 1)[first]
    return mix(value + (after - first).astype(np.uint64))


class TextBlock:
    """Some consecutive texts: their bytes, and where each one starts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets
        self.n_texts = len(offsets) - 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    @cached_property
    def is_space(self) -> np.ndarray:
        return _IS_SPACE[self.data]

    @cached_property
    def _text_start(self) -> np.ndarray:
        flags = np.zeros(len(self.data) + 1, bool)
        flags[self.offsets] = True
        return flags

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First and one-past-last byte of each word."""
        inside = ~self.is_space
        edge = self._text_start
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= self.is_space[:-1] | edge[1:-1]
        ends[:-1] &= self.is_space[1:] | edge[1:-1]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    @cached_property
    def word_text(self) -> np.ndarray:
        return self.text_of(self.words[0])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """First and one-past-last byte of each non-empty text's lines, split
        at line feeds. A line feed at the very end of a text opens no line."""
        breaks = self.data == 10
        starts = self._text_start[:-1].copy()
        starts[1:] |= breaks[:-1]
        first = np.flatnonzero(starts)
        after = np.append(first[1:], len(self.data)) if len(first) else first
        return first, after - breaks[after - 1]

    @cached_property
    def _prefix(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers_of(_BASE, len(self.data)), out=out[1:])
        return out

    def span_hash(self, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes give equal hashes, in any block."""
        shift = _powers_of(_BASE_INVERSE, len(self.data) + 1)
        value = (self._prefix[after] - self._prefix[first]) * shift[first]
        return mix(value + (after - first).astype(np.uint64))

    def shingles(self, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``n`` words inside one text."""
        count = len(self.words[0]) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes = self.span_hash(*self.words)
        value = np.zeros(count, np.uint64)
        for i in range(n):
            value = mix(value + hashes[i : i + count])
        at = np.flatnonzero(self.word_text[:count] == self.word_text[n - 1 :])
        return at, value[at]


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts in order, in blocks of about ``max_bytes`` (a longer text is a
    block of its own). A null is an empty text."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32) if len(texts) else np.zeros(1, np.int64)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        yield TextBlock(data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        start = stop
