"""Exact top-k search by inner product, with branch and bound over dimension blocks.

Vectors lie in columns: one row per dimension. The product with a query is
summed block by block of dimensions. After each block the norms of the rest
bound what a candidate can still gain (Cauchy and Schwarz), and candidates that
can't reach the k best any more are dropped from the columns.

Queries and candidates are cut into blocks of bounded size, and every pair of
blocks is a task of its own, so neither side is broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8_192  # vectors; blocks of one size on both sides move the fewest
CANDIDATE_BLOCK = 8_192
DIMENSIONS = 16  # summed before candidates are compacted


def best_products(query: np.ndarray, columns: np.ndarray, rests: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best candidates: highest product, then smallest id.

    ``columns`` has one row per dimension, ``rests`` the norms of what follows
    each block of dimensions.
    """
    alive, sums = np.arange(columns.shape[1]), np.zeros(columns.shape[1], columns.dtype)
    for block, start in enumerate(range(0, len(query), DIMENSIONS)):
        part = slice(start, start + DIMENSIONS)
        sums = sums + query[part] @ (columns[part] if len(alive) == columns.shape[1] else columns[part, alive])
        most = np.sqrt((query[start + DIMENSIONS:].astype(float) ** 2).sum()) * rests[block, alive]
        most = most * (1 + 1e-9) + 1e-6  # rounding must not lose a candidate
        if len(alive) > k:
            least = np.partition(sums - most, -k)[-k]  # k candidates reach this for certain
            kept = sums + most >= least
            alive, sums = alive[kept], sums[kept]
    return alive[np.lexsort((ids[alive], -sums))[:k]]


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of one block for each query of another; a query never finds itself."""
    found = []
    if len(queries) and len(candidates):
        ids = candidates["id"].to_numpy()
        rows = np.stack(candidates["vector"].to_numpy())
        looked = np.stack(queries["vector"].to_numpy())
        # Doubles are exact, and faster, while no sum can pass 2**53.
        largest = float(np.abs(rows).max(initial=0)) * float(np.abs(looked).max(initial=0)) * rows.shape[1]
        kind = np.float64 if largest < 2 ** 53 else np.int64
        columns = np.ascontiguousarray(rows.T.astype(kind))
        looked = looked.astype(kind)
        squares = np.add.reduceat(columns.astype(float) ** 2, np.arange(0, len(columns), DIMENSIONS), axis=0)
        rests = np.sqrt(squares[::-1].cumsum(axis=0)[::-1] - squares)
        for query_id, query in zip(queries["id"], looked):
            best = best_products(query, columns, rests, ids, k + 1)
            best = best[ids[best] != query_id][:k]
            found.append(pd.DataFrame({"query_id": query_id, "id": ids[best], "score": (query @ columns[:, best]).astype(np.int64)}))
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates with the highest inner products for every query.

    Both tables have ``id`` (bigint) and ``vector`` (array of bigint), all of
    one length. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``;
    ties go to the smaller id, and a query has fewer rows if there are fewer
    candidates other than itself. Rows with a null id or vector take no part,
    and a repeated id counts once, with one of its vectors.
    """
    clean = lambda frame: (frame.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
                           .groupBy("id").agg(F.min("vector").alias("vector")))
    queries, candidates = clean(queries), clean(candidates)
    blocks_of = lambda frame, size: max(1, -(-frame.count() // size))
    n_queries, n_candidates = blocks_of(queries, QUERY_BLOCK), blocks_of(candidates, CANDIDATE_BLOCK)
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.withColumn("q", own(n_queries)).withColumn("c", every(n_candidates))
    right = candidates.withColumn("c", own(n_candidates)).withColumn("q", every(n_queries))
    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(
        lambda a, b: search_block(a, b, k), "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def scaled_integers(vector: Column, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null for a vector that is null or has a null or non-finite component."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * scale).cast("bigint")))
