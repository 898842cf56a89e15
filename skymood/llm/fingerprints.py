"""Short fingerprints of documents that stay alike when a text is edited.

Overlapping byte triplets are hashed into buckets and counted. The digest holds
the quartile of each bucket's count (two bits) and the logarithm of the length,
so edits change few digits. Two digests are compared by a bounded difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skymood.llm.text_bytes import slices

BUCKETS = 256
LENGTH_STEPS = 16  # of the length's code for each doubling
_MOST_LENGTH = 8  # a larger difference of length codes counts as this


def quartile_digests(texts: pa.Array) -> list[str]:
    """Hexadecimal digest per text: three digits of length, then the buckets' quartiles."""
    digests = []
    for part in slices(texts):
        data = part.data.astype(np.uint32)
        row = part.row_of_byte()
        counts = np.zeros((part.rows, BUCKETS), np.int64)
        if len(data) > 2:
            triplets = data[:-2] | data[1:-1] << 8 | data[2:] << 16
            inside = row[:-2] == row[2:]
            bucket = (triplets[inside] * np.uint32(0x9E3779B1)) >> np.uint32(24)
            counts = np.bincount(row[:-2][inside] * BUCKETS + bucket, minlength=part.rows * BUCKETS).reshape(-1, BUCKETS)
        ordered = np.sort(counts, axis=1)
        quartiles = np.zeros_like(counts)
        for at in (BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4):
            quartiles += counts > ordered[:, at - 1:at]
        packed = quartiles.reshape(part.rows, -1, 4) @ np.array([64, 16, 4, 1])
        lengths = np.round(LENGTH_STEPS * np.log2(1 + np.diff(part.starts))).astype(int)
        digests.extend(f"{n:03x}{row.tobytes().hex()}" for n, row in zip(lengths, packed.astype(np.uint8)))
    return digests


def digest_likeness(first: list[str], second: list[str]) -> np.ndarray:
    """1 for equal digests down to 0: one less the bounded share of differing quartiles and length."""
    if not first:
        return np.zeros(0)

    def parts(digests: list[str]) -> tuple[np.ndarray, np.ndarray]:
        packed = np.frombuffer(bytes.fromhex("".join(d[3:] for d in digests)), np.uint8).reshape(len(digests), -1)
        return np.array([int(d[:3], 16) for d in digests]), packed[:, :, None] >> np.array([6, 4, 2, 0], np.uint8) & 3

    (length_a, a), (length_b, b) = parts(first), parts(second)
    # Opposite quartiles count double, so that chance agreement weighs less.
    steps = np.array([0, 1, 2, 6])[np.abs(a.astype(int) - b)].sum(axis=(1, 2))
    apart = np.minimum(np.abs(length_a - length_b), _MOST_LENGTH) * (BUCKETS / 16)
    return np.clip(1 - (steps + apart) / (2 * BUCKETS), 0, 1)


def fingerprint(text: Column) -> Column:
    """The text's digest. Equal texts have equal digests; null counts as empty."""
    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array(quartile_digests(texts), pa.string())

    return digest(text.cast("string"))


def likeness(first: Column, second: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if either is null."""
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        empty = "0" * (3 + BUCKETS // 2)
        missing = np.array(a.is_null()) | np.array(b.is_null())
        values = digest_likeness(a.fill_null(empty).to_pylist(), b.fill_null(empty).to_pylist())
        return pa.array(values, mask=missing)

    return compare(first, second)
