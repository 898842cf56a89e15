"""Attach gridded weather to rows by forecast cycle and nearest grid point.

Both axes of the grid are regular: time in 6-hour cycles, space in a lattice
of ``step`` degrees. The nearest-point, containing-cycle lookup is therefore an
*equi-join on computed integer keys* ``(cycle_idx, iy, ix)``, which Spark
plans as a broadcast hash join when the grid is small and a sort-merge join
otherwise; adaptive execution splits skewed post keys (for example one busy
account posting from one spot). Keys are integers, never doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.functions.forecast import DEFAULT_FILTER_URL, grid_url
from skymood.functions.geo import EUROPE, Box, grid_index
from skymood.functions.time import CYCLE_MS, cycle_index, epoch_ms, forecast_cycle
from skymood.sources.weather import DEFAULT_METRICS, pivot_weather_grid

KEYS = ["_cycle_idx", "_iy", "_ix"]
# Largest grid, in rows of the table handed in, that is broadcast to every
# task: at most this many keyed rows of a few doubles each (about 100 MB).
BROADCAST_LIMIT_ROWS = 2_000_000
NOWHERE_KEYS = 1 << 20  # keys, far off any lattice, for rows that have no place or time


def keyed_grid(grid_wide: DataFrame, metric_columns: list[str], origin=(0.0, 0.0),
               step: float = 1.0) -> DataFrame:
    """The pivoted grid keyed by cycle index and lattice index.

    Points off the lattice and cycles off the 6-hour boundaries can never be
    nearest to anything and are dropped.
    """
    ms = epoch_ms("cycle")
    fy = (F.col("lat") - F.lit(origin[0])) / F.lit(step)
    fx = (F.col("lon") - F.lit(origin[1])) / F.lit(step)
    return (grid_wide
            .where((F.pmod(ms, F.lit(CYCLE_MS)) == 0) & (fy == F.floor(fy)) & (fx == F.floor(fx)))
            .select(cycle_index(ms).alias("_cycle_idx"), fy.try_cast("int").alias("_iy"),
                    fx.try_cast("int").alias("_ix"), *metric_columns))


def join_weather(df: DataFrame, grid: DataFrame, lat_col: str = "lat", lon_col: str = "lon",
                 ms_col: str = "created_ms", metrics=DEFAULT_METRICS, origin=(0.0, 0.0),
                 step: float = 1.0, pivoted: bool = False,
                 broadcast_limit_rows: int = BROADCAST_LIMIT_ROWS) -> DataFrame:
    """Add one double column per metric: the value at the nearest grid point
    in the cycle containing the row's time.

    Keeps every row (left join); an off-grid point, a missing cycle or a null
    value gives nulls. Refuses output names that already exist.

    The grid side is broadcast only when the row count of the grid handed in,
    an upper bound on its keyed rows, is within ``broadcast_limit_rows``; for
    an unfiltered Parquet table Spark answers that count from file footers.
    Larger grids are joined by sort-merge, where adaptive execution splits
    skewed post keys. Rows without a place or time match nothing; they are
    spread over the tasks of that join instead of meeting in one.
    """
    names = [c for _, c in metrics]
    clash = [c for c in names if c in df.columns]
    if clash:
        raise ValueError(f"columns already exist: {clash}")
    wide = grid if pivoted else pivot_weather_grid(grid, metrics)
    right = keyed_grid(wide, names, origin, step)
    left = df.select("*", cycle_index(F.col(ms_col)).alias("_cycle_idx"),
                     grid_index(lat_col, origin[0], step).alias("_iy"),
                     grid_index(lon_col, origin[1], step).alias("_ix"))
    if grid.count() <= broadcast_limit_rows:
        right = F.broadcast(right)
    else:
        right = right.hint("merge")
        placeless = F.col("_cycle_idx").isNull() | F.col("_iy").isNull() | F.col("_ix").isNull()
        nowhere = F.pmod(F.xxhash64(ms_col, lat_col, lon_col), F.lit(NOWHERE_KEYS)) - 2**31
        left = left.withColumn("_iy", F.when(placeless, nowhere.cast("int")).otherwise(F.col("_iy")))
    return left.join(right, on=KEYS, how="left").drop(*KEYS)


def forecast_files(posts: DataFrame, box: Box = EUROPE, prefix: str = DEFAULT_FILTER_URL) -> DataFrame:
    """Distinct forecast cycles of the posts, each with its file's address and number of posts."""
    cycles = posts.groupBy(forecast_cycle("created_ms").alias("cycle")).agg(F.count(F.lit(1)).alias("n_posts"))
    return cycles.select("cycle", grid_url(F.unix_millis("cycle"), box, prefix).alias("url"), "n_posts")
