"""Pack documents' tokens into training windows of one size with little padding.

Every document is encoded and followed by an end id. A document longer than a
window fills whole windows first; only such documents are cut. What is left is
dealt into windows by multiway differencing (Karmarkar and Karp): partial
partitions with opposing imbalances are merged until one near-equal partition
remains. If one of its windows exceeds the capacity, the number of windows
rises. A task handles its rows as they come and holds one group of windows at a
time, so nothing is shuffled and memory doesn't depend on the number of
documents.
"""

from __future__ import annotations

import heapq
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymood.llm.byte_tokens import byte_encoder
from skymood.llm.storage import tokenizer_file

WINDOW = 2048
END_ID = 1
GROUP_WINDOWS = 64  # windows that are dealt together; more take longer and leave less padding


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items into ``windows`` near-equal lots; returns the items' positions by lot.

    Each item starts as a partition of its own. The two partitions with the
    largest spread are merged, the heaviest lot of one with the lightest of
    the other, until one is left.
    """
    if not sizes:
        return [[] for _ in range(windows)]
    heap = []
    for at, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, at, sums, [None] * (windows - 1) + [(at,)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, key, sums, lots = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        sums = sums + other[::-1]
        order = np.argsort(sums, kind="stable")
        # A lot is a nested pair until the end, so that merging takes constant time.
        merged = [b if a is None else a if b is None else (a, b) for a, b in zip(lots, reversed(more))]
        sums = sums[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), key, sums, [merged[i] for i in order]))
    return [_flat(lot) for lot in heap[0][3]]


def _flat(lot) -> list[int]:
    out, open_ = [], [lot] if lot is not None else []
    while open_:
        part = open_.pop()
        if isinstance(part, int):
            out.append(part)
        else:
            open_.extend(part)
    return sorted(out)


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Deal whole items, none above capacity, into near-equal windows: lists of their positions.

    The number of windows starts where all would be full and rises while one exceeds the capacity.
    """
    windows = -(-sum(sizes) // capacity)
    while True:
        lots = difference(sizes, windows)
        if all(sum(sizes[item] for item in lot) <= capacity for lot in lots):
            return lots
        windows += 1


class _Packer:
    """Pieces of one task: (document, start, length, checksum, its tokens, sequence, offset)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: list[tuple] = []  # (document, ids, start, length)
        self.pooled = 0

    def add(self, document, ids: array) -> Iterator[tuple]:
        full = len(ids) - len(ids) % self.capacity
        for start in range(0, full, self.capacity):
            yield from self._sequence([(document, ids, start, self.capacity)])
        if full < len(ids):
            self.pool.append((document, ids, full, len(ids) - full))
            self.pooled += len(ids) - full
        if self.pooled >= GROUP_WINDOWS * self.capacity:
            yield from self.deal()

    def deal(self) -> Iterator[tuple]:
        """Pack all that is pooled."""
        group, self.pool, self.pooled = self.pool, [], 0
        for window in fill_windows([piece[3] for piece in group], self.capacity):
            yield from self._sequence([group[item] for item in window])

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, ids, start, length in pieces:
            checksum = zlib.crc32(ids[start: start + length].tobytes())
            yield document, start, length, checksum, len(ids), self.sequence, offset
            offset += length
        self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, key: str = "doc_id",
                   text: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every document's tokens into pieces and place each in a window.

    Returns one row per piece: the key, ``start`` and ``length`` in the
    document's ids, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` there. Windows
    hold at most ``window`` tokens and lack a few hundredths of that on
    average; a document is cut only where it is longer than a window. A null or empty text has only its end id.
    Repeated rows are packed each, a null key stays null, other columns are
    ignored, and an empty table gives an empty result.
    """
    rank_file = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    frame = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([T.StructField(key, frame.schema["key"].dataType)]
                          + [T.StructField(name, T.LongType()) for name in columns])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(rank_file).encode
        end = array("I", [END_ID])
        packer = _Packer(window, TaskContext.get().partitionId() << 33)
        kind = None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            keys, *numbers = zip(*rows)
            arrays = [pa.array(keys, kind), *(pa.array(column, pa.int64()) for column in numbers)]
            return pa.RecordBatch.from_arrays(arrays, names=[key, *columns])

        for batch in batches:
            kind = batch.schema.field(0).type
            rows: list[tuple] = []
            for document, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows.extend(packer.add(document, encode(body or "") + end))
            if rows:
                yield table(rows)
        if rows := list(packer.deal()):
            yield table(rows)

    return frame.mapInArrow(pack, schema)
