"""The decoded forecast grid.

The grid arrives in long format ``(cycle, lat, lon, variable, value)``, one
row per cycle, point and variable, with longitudes in 0..360 form. Jobs need
one row per cycle and point with the selected variables as columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymood.functions.geo import Box

# Grid variables the weather jobs read, in their default order, with the
# output column each one becomes.
DEFAULT_METRICS: tuple[tuple[str, str], ...] = (
    ("Pressure_surface", "pressure"),
    ("Temperature_surface", "temperature"),
    ("Relative_humidity_height_above_ground", "humidity"),
)


def signed_longitude(lon: Column) -> Column:
    """Longitudes of 180 or more read as ``lon - 360``."""
    return F.when(lon >= 180, lon - 360).otherwise(lon)


def pivot_weather_grid(grid: DataFrame, metrics=DEFAULT_METRICS, box: Box | None = None) -> DataFrame:
    """One row per ``(cycle, lat, lon)`` with a column per selected variable.

    The variable filter is pushed into the scan. Repeated rows count once and
    conflicting values resolve to the largest, so the result has exactly one
    row per key and cannot multiply rows in a later join.
    """
    names = [v for v, _ in metrics]
    selected = (grid.where(F.col("variable").isin(names))
                .select("cycle", "lat", signed_longitude(F.col("lon")).alias("lon"), "variable", "value"))
    if box is not None:
        selected = selected.where(F.col("lat").between(box.south, box.north)
                                  & F.col("lon").between(box.west, box.east))
    aggs = [F.max(F.when(F.col("variable") == v, F.col("value"))).alias(c) for v, c in metrics]
    return selected.groupBy("cycle", "lat", "lon").agg(*aggs)
