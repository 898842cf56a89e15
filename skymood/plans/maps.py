"""Happiness maps and mood per cycle from the exported happiness points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions.geo import EUROPE, Box
from skymood.operators.maps import fold_map, mean_map, with_map_cell
from skymood.sources.tables import read_table


def _points(spark: SparkSession, folder: str, box: Box) -> DataFrame:
    points = read_table(spark, folder, "happiness_points").where(
        F.col("cycle").isNotNull() & F.col("polarity").isNotNull())
    return with_map_cell(points, box=box).where("in_map")


def happiness_map(spark: SparkSession, folder: str, box: Box = EUROPE) -> DataFrame:
    """Order-dependent map level per cycle and cell, folded in row_no order."""
    points = _points(spark, folder, box)
    return fold_map(points, "row_no").select("cycle", "cell_y", "cell_x", "n_points", "level")


def happiness_mean_map(spark: SparkSession, folder: str, box: Box = EUROPE) -> DataFrame:
    """Mean polarity per cycle and cell."""
    return mean_map(_points(spark, folder, box)).select("cycle", "cell_y", "cell_x", "n_points", "level")


def sentiment_by_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Europe-wide count, mean polarity and positive share per cycle."""
    points = read_table(spark, folder, "happiness_points").where(
        F.col("cycle").isNotNull() & F.col("polarity").isNotNull())
    return points.groupBy("cycle").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("polarity").alias("mean_polarity"),
        F.avg((F.col("polarity") > 0.5).cast("double")).alias("share_positive"))
