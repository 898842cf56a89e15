"""Whole batches of texts as flat byte arrays, for vectorised counting and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at a time. It bounds the working memory; one longer text is
# still handled whole.
SLICE_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x5851F42D4C957F2D  # odd, so powers of it are invertible modulo 2**64


@dataclass
class TextSlice:
    """Consecutive texts of a batch: their UTF-8 bytes and where each starts."""

    rows: int
    starts: np.ndarray  # int64, one more than there are rows
    data: np.ndarray  # uint8

    def row_of_byte(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.starts))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, side="right")) - 1)
        yield TextSlice(end - row, starts[row:end + 1] - starts[row], data[starts[row]:starts[end]])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _GOLDEN
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def words(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (a run of bytes other than ASCII white space) and the row it is in."""
    if not len(texts.data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    gap = _IS_SPACE[texts.data]
    first = ~gap
    first[1:] &= gap[:-1]
    inner = texts.starts[1:-1]
    inner = inner[inner < len(gap)]
    first[inner] = ~gap[inner]  # a text starts a word, whatever the text before it ends with
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = np.where(gap, np.uint64(0), _BYTE_VALUES[texts.data]) * _powers(_STEP, len(gap))
    sums = np.add.reduceat(values, begins)
    # Divide by the power at the word's start: equal words hash alike anywhere.
    hashes = mix(sums * _powers(pow(_STEP, -1, 1 << 64), len(gap))[begins])
    return hashes, np.searchsorted(texts.starts, begins, side="right") - 1
