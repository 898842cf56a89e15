"""Hard negatives for contrastive training, found through rotated one-bit codes.

Every vector is turned by one random rotation and reduced to the signs of its
components. With it stay the alignment, which is its product with the unit vector of these signs,
and the same for what the signs leave over, a few levels deep. The product of an
anchor with a vector is then estimated by counting bits, and the Cauchy-Schwarz
inequality bounds what the last level left over, so each product lies in a
known interval for certain. Only candidates whose interval reaches the best
ones are scored exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymood.llm.storage import written

LEVELS = 4
PLANES = 6  # bits of an anchor's components when bits are counted
BLOCK = 8_192  # vectors, on both sides of a comparison
ROTATION_SEED = 11
CODED = "id bigint, label int, vector array<bigint>, codes array<bigint>, alignments array<double>, rest double"


def random_rotation(size: int, seed: int = ROTATION_SEED) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def one_bit_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits by row, level and word; alignments by row and level; and the norms of what is left over."""
    rest, root = rotated.astype(float), np.sqrt(rotated.shape[1])
    codes, alignments = [], []
    for _ in range(LEVELS):
        positive = rest > 0
        alignment = np.abs(rest).sum(axis=1) / root
        rest = rest - np.where(positive, 1.0, -1.0) * (alignment / root)[:, None]
        codes.append(_packed(positive))
        alignments.append(alignment)
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.sqrt((rest ** 2).sum(axis=1))


def product_intervals(query: np.ndarray, codes: np.ndarray, alignments: np.ndarray, rests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of the products of a rotated query with coded vectors, and how far they can be off."""
    root, largest = np.sqrt(len(query)), (1 << PLANES) - 1
    low = query.min()
    step = (query.max() - low) / largest or 1.0
    levels = np.rint((query - low) / step).astype(np.int64)
    planes = _packed((levels >> np.arange(PLANES)[:, None]) & 1 == 1)
    count = lambda words: np.bitwise_count(words).sum(axis=-1, dtype=np.int64)
    shared = sum(count(codes & plane) << bit for bit, plane in enumerate(planes))
    along = (low * (2 * count(codes) - len(query)) + step * (2 * shared - levels.sum())) / root
    blur = np.abs(query - low - step * levels).sum() / root
    # What the last level left over is at right angles to its signs.
    across = np.sqrt(np.clip(query @ query - np.clip(np.abs(along[:, -1]) - blur, 0, None) ** 2, 0, None))
    reach = alignments.sum(axis=1)
    rounding = 1e-9 * np.sqrt(query @ query) * (reach + rests) + 1e-6
    return (alignments * along).sum(axis=1), reach * blur + rests * across + rounding


class CodedBlock:
    """Candidates of one block, in arrays."""

    def __init__(self, rows: pd.DataFrame, largest_query: float):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = np.stack(rows["vector"].to_numpy())
        # Doubles are exact, and faster, while no sum can pass 2**53.
        largest = float(np.abs(vectors).max(initial=0)) * largest_query * vectors.shape[1]
        self.vectors = vectors.astype(np.float64 if largest < 2 ** 53 else np.int64)
        self.alignments, self.rests = np.stack(rows["alignments"].to_numpy()), rows["rest"].to_numpy()
        self.codes = np.stack(rows["codes"].to_numpy()).view(np.uint64).reshape(len(rows), LEVELS, -1)

    def best(self, query: np.ndarray, rotated: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every window of scores, its k best allowed candidates (positions, scores): highest first, then smallest id."""
        at = np.flatnonzero(allowed)
        query = query.astype(self.vectors.dtype)
        exact = lambda positions: (self.vectors[positions] @ query).astype(np.int64)
        estimate, off = product_intervals(rotated, self.codes[at], self.alignments[at], self.rests[at])
        wanted = np.zeros(len(at), bool)
        for least, most in windows:
            inside = (estimate + off >= least) & (estimate - off <= most)
            tried = np.flatnonzero(inside & (estimate <= most))
            if len(tried) > 4 * k:  # the exact scores of likely ones tell how far down the rest must reach
                tried = tried[np.argpartition(-estimate[tried], 4 * k)[:4 * k]]
            scores = exact(at[tried])
            scores = np.sort(scores[(scores >= least) & (scores <= most)])
            if len(scores) >= k:
                inside &= estimate + off >= scores[-k]
            wanted |= inside
        at = at[wanted]
        scores = exact(at)
        found = []
        for least, most in windows:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            inside = inside[np.lexsort((self.ids[at[inside]], -scores[inside]))[:k]]
            found.append((at[inside], scores[inside]))
        return found


def _with_codes(rows: DataFrame, rotation: np.ndarray) -> DataFrame:
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes, alignments, rests = one_bit_codes(np.stack(batch["vector"].to_numpy()) @ rotation)
                yield batch.assign(codes=list(codes.view(np.int64).reshape(len(batch), -1)), alignments=list(alignments), rest=rests)

    return rows.select("id", "label", "vector").mapInPandas(code, CODED)


def _compare(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], search, schema: str) -> DataFrame:
    """Run ``search`` on every pair of an anchor block and a row block; neither side is broadcast."""
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.withColumn("a", own(blocks[0])).withColumn("r", every(blocks[1]))
    right = rows.withColumn("r", own(blocks[1])).withColumn("a", every(blocks[0]))
    names = [field.split()[0] for field in schema.split(", ")]

    def pair(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            queries = np.stack(anchors["vector"].to_numpy())
            block = CodedBlock(rows, float(np.abs(queries).max(initial=0)))
            for anchor, query in zip(anchors.itertuples(), queries):
                found.extend(search(anchor, query, block))
        return pd.DataFrame({name: np.concatenate([part[i] for part in found]) if found else np.array([], np.int64)
                             for i, name in enumerate(names)})

    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInPandas(pair, schema)


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """Negatives that are nearly as close to an anchor as its positives are.

    ``vectors`` has ``id`` (bigint), ``label`` (int) and ``vector`` (array of
    bigint, all of one length); ``is_anchor`` is a condition on these. A score
    is the inner product with the anchor. An anchor's positives are the best
    other rows of its label; for each of them its negatives are the best rows of
    other labels whose scores lie between the two percentages of the positive's
    score, edges included. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. There are fewer rows where there
    are fewer candidates, and none for a positive with a negative score. Rows
    with a null id, label or vector, or an empty vector, take no part; a
    repeated id counts once, with its smallest label and vector; other columns
    are ignored, and an empty table gives an empty result.
    """
    clean = (vectors.select("id", F.col("label").cast("int").alias("label"), "vector")
             .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0))
             .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"))
    clean = written(clean, "labelled-vectors")
    size = clean.agg(F.max(F.size("vector"))).first()[0] or 1
    rotation = random_rotation(size)
    rows = written(_with_codes(clean, rotation), "coded-vectors")
    anchors = rows.where(is_anchor).select("id", "label", "vector")
    blocks = tuple(max(1, -(-frame.count() // BLOCK)) for frame in (anchors, rows))

    def find_positives(anchor, query: np.ndarray, block: CodedBlock):
        allowed = (block.labels == anchor.label) & (block.ids != anchor.id)
        for at, scores in block.best(query, query @ rotation, allowed, [(-np.inf, np.inf)], positives):
            yield np.full(len(at), anchor.id), block.ids[at], scores

    found = _compare(anchors, rows, blocks, find_positives, "anchor_id bigint, id bigint, score bigint")
    best = (_first(found, ["anchor_id"], positives).groupBy("anchor_id")  # a few rows for each anchor
            .agg(F.collect_list("id").alias("positive_ids"), F.collect_list("score").alias("positive_scores")))
    anchors = written(anchors.join(best, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    least, most = percent

    def find_negatives(anchor, query: np.ndarray, block: CodedBlock):
        # Whole scores between the percentages; Python's integers can't overflow.
        windows = [(-(-least * int(score) // 100), most * int(score) // 100) for score in anchor.positive_scores]
        found = block.best(query, query @ rotation, block.labels != anchor.label, windows, negatives)
        for positive, score, (at, scores) in zip(anchor.positive_ids, anchor.positive_scores, found):
            yield np.full(len(at), anchor.id), np.full(len(at), positive), np.full(len(at), score), block.ids[at], scores

    found = _compare(anchors, rows, blocks, find_negatives,
                     "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
