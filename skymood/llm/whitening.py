"""Whiten embeddings: centre them, turn them to their principal components and scale each to variance 1.

Rows of a table become the rows of a distributed ``BlockMatrix``. Its transpose
times itself is the scatter matrix, which is as small as one vector is long;
its eigenvectors are found on the driver, and another block multiplication
projects all rows on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.llm.storage import written

BLOCK_ROWS = 4096
BLOCK_COLUMNS = 1024  # of vectors that are longer
BLOCKS_PER_TASK = 4  # row blocks whose products one task adds up


class Whitened(NamedTuple):
    """Whitened rows and what they were whitened with."""

    rows: DataFrame  # id, deviation, whitened (one number per component)
    n: int
    variances: np.ndarray  # of the components, falling
    total_variance: float
    identity_error: float


def numbered(frame: DataFrame, into: str) -> DataFrame:
    """Write the rows with numbers from 0 without gaps.

    The numbers are part of the written table, so they stay the same when a
    lost executor's tasks run again.
    """
    placed = written(frame.withColumn("_id", F.monotonically_increasing_id()), "rows")
    part = F.shiftright("_id", 33)
    counts = sorted(map(tuple, placed.groupBy(part).count().collect()))  # one row for each task that wrote
    before = np.cumsum([0, *(count for _, count in counts)]).tolist()
    starts = placed.sparkSession.createDataFrame(
        [(number, start) for (number, _), start in zip(counts, before)], "_part long, _start long")
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(into, F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_id", "_part", "_start"))


@contextmanager
def _blocks(rows: DataFrame, column: str, n: int, width: int, block_columns: int) -> Iterator[BlockMatrix]:
    """The matrix of an array column, with row numbers from ``_at``.

    Its blocks stay on the executors' disks until the end: a multiplication
    reads both sides twice, and would put the blocks together again each time.
    """
    rows = rows.select(F.col("_at").alias("index"), array_to_vector(column).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector"), n, width).toBlockMatrix(BLOCK_ROWS, block_columns)
    matrix.persist(StorageLevel.DISK_ONLY)
    try:
        yield matrix
    finally:
        matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)


def _product(left: BlockMatrix, right: BlockMatrix, tasks: int = 1) -> BlockMatrix:
    """Multiply, with the inner dimension split over ``tasks``; PySpark's own method can't split it."""
    return BlockMatrix(left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, tasks),
                       left.rowsPerBlock, right.colsPerBlock)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    tasks = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    return _product(matrix.transpose(), matrix, tasks).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int) -> Whitened | None:
    """Project every vector on the leading principal components, each scaled to variance 1.

    ``vectors`` has ``id`` (any type, may be null or repeat) and ``vector``
    (array of bigint, all of one length); rows with a null vector are left out,
    and other columns are ignored. Covariances are over all rows, with the
    number of rows as divisor. Every row is centred exactly, in integers,
    before anything is multiplied. Components come by falling variance; those without variance are left out,
    so there may be fewer than ``components``. ``deviation`` is the exact sum over dimensions of
    (n * x - sum of x) ** 2, null where no bigint holds it. ``identity_error``
    is the largest entry by which the covariance of the result differs from the
    identity matrix. An empty table has no components: the result is None.
    """
    spark = vectors.sparkSession
    table = numbered(vectors.select("id", "vector").where(F.col("vector").isNotNull()), "_at")
    sums = table.select(F.posexplode("vector")).groupBy("pos").agg(
        F.try_sum("col").alias("total"), F.avg("col").alias("mean"), F.count(F.lit(1)).alias("n"))
    sums = sums.orderBy("pos").collect()  # one row for each dimension
    if not sums:
        return None
    n, width = sums[0].n, len(sums)
    if any(row.n != n for row in sums):
        raise ValueError("vectors differ in length")
    totals = F.array(*[F.lit(row.total).cast("bigint") for row in sums])
    means = F.array(*[F.lit(row.mean if row.total is None else row.total / n) for row in sums])
    difference = F.zip_with("vector", totals, lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n).cast("bigint")), total))
    deviation = F.aggregate("difference", F.lit(0).cast("bigint"), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))
    # Numbers too large for exact differences are centred as doubles.
    exact = F.transform("difference", lambda x: x / F.lit(float(n)))
    near = F.zip_with("vector", means, lambda x, mean: x.cast("double") - mean)
    centred = written(table.select("id", "_at", "vector", difference.alias("difference")).select(
        "id", "_at", deviation.alias("deviation"), F.zip_with(exact, near, lambda a, b: F.coalesce(a, b)).alias("centred")), "centred")

    block_columns = min(width, BLOCK_COLUMNS)
    with _blocks(centred, "centred", n, width, block_columns) as matrix:
        values, directions = np.linalg.eigh(_scatter(matrix) / n)
        values, directions = values[::-1], directions[:, ::-1]
        total = float(values.clip(0).sum())
        rank = int((values > values[0] * width * np.finfo(float).eps).sum()) if total else 0
        kept = min(components, rank)
        if not kept:
            return Whitened(centred.select("id", "deviation", F.array().cast("array<double>").alias("whitened")), n, values[:0], total, 0.0)
        scaled = directions[:, :kept] / np.sqrt(values[:kept])
        parts = [((at // block_columns, 0), Matrices.dense(len(part), kept, part.ravel("F")))
                 for at in range(0, width, block_columns) for part in [scaled[at: at + block_columns]]]
        whitening = BlockMatrix(spark.sparkContext.parallelize(parts), block_columns, kept, width, kept)
        projected = _product(matrix, whitening).toIndexedRowMatrix()
        # Taken as the table that its own ``rows`` starts from, so no row passes through Python.
        projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
        projected = written(projected.select(F.col("index").alias("_at"), vector_to_array("vector").alias("whitened")), "projected")

    with _blocks(projected, "whitened", n, kept, kept) as again:
        error = float(np.abs(_scatter(again) / n - np.eye(kept)).max())
    return Whitened(centred.join(projected, "_at").select("id", "deviation", "whitened"), n, values[:kept], total, error)



def whitened_components(vectors: DataFrame, components: int) -> DataFrame:
    """The result of ``whiten`` as a table with one row for each vector and component.

    Returns ``id``, ``component`` (from 1, by falling variance), ``n``, ``deviation``, ``whitened``, ``explained``
    (the component's share of the whole variance) and ``identity_error``.
    """
    found = whiten(vectors, components)
    if found is None:
        kind = vectors.schema["id"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"id {kind}, component int, n bigint, deviation bigint, whitened double, "
                                                        "explained double, identity_error double")
    shares = F.array(*[F.lit(float(share)) for share in found.variances / found.total_variance]).cast("array<double>")
    rows = found.rows.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("bigint").alias("n"), "deviation",
                       "whitened", F.get(shares, "at").alias("explained"), F.lit(found.identity_error).alias("identity_error"))
