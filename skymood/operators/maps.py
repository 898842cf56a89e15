"""Sentiment maps over 100 km Mercator cells.

Two levels are offered per cycle and cell:

* ``mean``: the arithmetic mean of polarity (order-free, partially aggregated);
* ``fold``: the map script's order-dependent level, ``v <- (v + p) / 2`` from
  ``v = 0`` over points in ascending order, i.e. ``sum_j p_j / 2**j`` with
  ``j = 1`` for the last point.

The fold is computed exactly and in parallel: it is associative over
consecutive segments, ``fold(A then B) = fold(B) + fold(A) / 2**len(B)``.
Points are folded in segments of consecutive order keys, the segments in longer
ones, and these in turn, so no task ever holds more than one segment of a cell,
even if the cell has a third of all points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.functions.geo import EUROPE, Box, mercator_cell, valid_latitude


def with_map_cell(df: DataFrame, lat_col: str = "lat", lon_col: str = "lon",
                  box: Box = EUROPE) -> DataFrame:
    """Add ``cell_y``, ``cell_x`` and ``in_map`` for rows with a valid latitude."""
    cy, cx, inside = mercator_cell(lat_col, lon_col, box)
    return (df.where(valid_latitude(lat_col) & F.col(lon_col).isNotNull())
            .withColumn("cell_y", cy).withColumn("cell_x", cx).withColumn("in_map", inside))


def mean_map(points: DataFrame, keys=("cycle", "cell_y", "cell_x"), value_col: str = "polarity") -> DataFrame:
    """``n_points`` and mean ``level`` per key."""
    return points.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_points"),
                                     F.avg(value_col).alias("level"))


SEGMENT_KEYS = (4096, 65_536)  # order keys in a segment, and segments in a longer one


def fold_map(points: DataFrame, order_col: str, keys=("cycle", "cell_y", "cell_x"),
             value_col: str = "polarity", segment_keys=SEGMENT_KEYS) -> DataFrame:
    """``n_points`` and the order-dependent fold ``level`` per key.

    ``order_col`` must be unique per row (a line number), so each segment holds
    at most as many entries as ``segment_keys`` says.
    """
    parts = points.select(*keys, F.col(order_col).alias("_at"), F.lit(1).cast("bigint").alias("_n"), (F.col(value_col) / 2).alias("_v"))
    for length in segment_keys:
        parts = _fold_segments(parts.withColumn("_segment", F.floor(F.col("_at") / length)), [*keys, "_segment"]).withColumnRenamed("_segment", "_at")
    return _fold_segments(parts, list(keys)).withColumnsRenamed({"_n": "n_points", "_v": "level"})


def _fold_segments(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Fold the parts of each key in ascending order into one part."""
    ordered = F.array_sort(F.collect_list(F.struct("_at", "_n", "_v")))
    folded = F.aggregate("_parts", F.lit(0.0), lambda level, part: level * F.pow(F.lit(2.0), -part["_n"]) + part["_v"])
    return (parts.groupBy(*keys).agg(ordered.alias("_parts"), F.sum("_n").alias("_n"))
            .select(*keys, "_n", folded.alias("_v")))
