"""Studies of how mood and posting relate to the weather where and when posts were written.

Sums of squares and products are taken around means and merged by Spark, so
rows are never joined to their group's mean, and values as large as air
pressure in pascals keep their digits. Only tables as small as the number of
days or variables reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymood.functions.geo import grid_index
from skymood.functions.time import CYCLE_MS, DAY_MS, cycle_index, forecast_cycle

VARIABLES = ["temperature", "pressure", "humidity"]
PLACE_AND_HOUR = ["iy", "ix", "cycle_hour"]


def at_place_and_hour(rows: DataFrame) -> DataFrame:
    """Add the whole-degree grid point, ``cycle`` (its index) and ``cycle_hour`` (UTC, 0 to 18) of every row."""
    return rows.select("*", grid_index("lat", 0.0, 1.0).alias("iy"), grid_index("lon", 0.0, 1.0).alias("ix"),
                       cycle_index("created_ms").alias("cycle")).withColumn("cycle_hour", cycle_hour("cycle"))


def cycle_hour(cycle: str) -> Column:
    """UTC hour at which a cycle starts."""
    return (F.pmod(F.col(cycle), F.lit(DAY_MS // CYCLE_MS)) * (CYCLE_MS // 3_600_000)).cast("int")


def _products(x: Column | str, y: Column | str) -> Column:
    """Aggregate expression: sum of products around the means; 0 without rows."""
    return F.coalesce(F.covar_pop(x, y) * F.count(F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), 1)), F.lit(0.0))


def anomaly_correlation(observations: DataFrame, variables=tuple(VARIABLES)) -> DataFrame:
    """Correlate polarity with each weather variable, as they are and as deviations from what is usual.

    Usual is the mean of all rows at the same grid point and hour of the day.
    Returns ``variable``, ``n_posts`` (rows with a value), ``n_groups``,
    ``r_raw`` and ``r_anomaly``; always one row for each variable. A correlation
    is null with fewer than two rows or where one side is constant.
    """
    rows = at_place_and_hour(observations)
    for v in variables:  # polarity of the rows that have the variable
        rows = rows.withColumn(f"polarity_{v}", F.when(F.col(v).isNotNull(), F.col("polarity")))
    keys = [F.col(c) for c in PLACE_AND_HOUR]
    moments = []
    for v in variables:
        moments += [F.count(v).alias(f"n_{v}"), _products(v, f"polarity_{v}").alias(f"xy_{v}"),
                    _products(v, v).alias(f"xx_{v}"), _products(f"polarity_{v}", f"polarity_{v}").alias(f"yy_{v}")]
    # One pass gives the groups and, as a group of its own, all rows together.
    groups = rows.groupingSets([keys, []], *keys).agg(F.grouping_id().alias("together"), *moments)
    per_group, overall = F.col("together") == 0, F.col("together") > 0
    correlation = lambda v, part: F.try_divide(
        F.sum(F.when(part, F.col(f"xy_{v}"))), F.sqrt(F.sum(F.when(part, F.col(f"xx_{v}")))) * F.sqrt(F.sum(F.when(part, F.col(f"yy_{v}")))))
    results = [F.struct(F.lit(v).alias("variable"),
                        F.coalesce(F.sum(F.when(per_group, F.col(f"n_{v}"))), F.lit(0)).alias("n_posts"),
                        F.count(F.when(per_group & (F.col(f"n_{v}") > 0), 1)).alias("n_groups"),
                        correlation(v, overall).alias("r_raw"), correlation(v, per_group).alias("r_anomaly")) for v in variables]
    return groups.agg(F.array(*results).alias("results")).select(F.inline("results"))


def neighbouring_cycles(grid: DataFrame, variables=tuple(VARIABLES), offsets=(-1, 0, 1)) -> DataFrame:
    """The pivoted grid with, for every cycle, the weather of the cycles around it: columns like ``humidity_1``
    for the cycle after it, in the order of ``offsets`` from 0."""
    moved = grid.select("lat", "lon", *variables, "cycle", F.explode(F.array(*map(F.lit, offsets))).alias("offset"))
    cycle = F.timestamp_millis(F.unix_millis("cycle") - F.col("offset") * CYCLE_MS)
    return moved.groupBy(cycle.alias("cycle"), "lat", "lon").agg(
        *[F.max(F.when(F.col("offset") == offset, F.col(v))).alias(f"{v}_{i}") for v in variables for i, offset in enumerate(offsets)])


def lagged_correlation(posts: DataFrame, variables=tuple(VARIABLES), offsets=(-1, 0, 1)) -> DataFrame:
    """Correlate polarity with the weather of neighbouring cycles, over posts that have all of them.

    ``posts`` has polarity and the columns of ``neighbouring_cycles``. Returns
    ``variable``, ``cycle_offset``, ``n_posts`` and ``r``, always one row for
    each variable and offset.
    """
    results = []
    for v in variables:
        names = [f"{v}_{i}" for i in range(len(offsets))]
        complete = F.lit(True)
        for name in names:
            complete = complete & F.col(name).isNotNull()
        mood = F.when(complete, F.col("polarity"))
        for name, offset in zip(names, offsets):
            value = F.when(complete, F.col(name))
            r = F.try_divide(F.covar_pop(value, mood), F.stddev_pop(value) * F.stddev_pop(mood))
            results.append(F.struct(F.lit(v).alias("variable"), F.lit(offset).alias("cycle_offset"), F.count(value).alias("n_posts"), r.alias("r")))
    return posts.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _solve(products: np.ndarray) -> np.ndarray | None:
    """Least squares of the first variable on the others, from their centred products; None if it isn't unique."""
    spread = np.sqrt(np.diag(products)[1:].clip(0))
    if not (spread > 0).all():
        return None
    scaled = products[1:, 1:] / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled)[0] < 1e-10:
        return None
    return np.linalg.solve(scaled, products[1:, 0] / spread) / spread


def weather_effect(observations: DataFrame, variables=tuple(VARIABLES)) -> DataFrame:
    """Joint effect of the weather on polarity at the same place and hour, with errors that leave out one day at a time.

    Polarity's deviations from its mean at the grid point and hour are fitted by
    the weather's. The error of a coefficient is the jackknife's over UTC days,
    since posts of one day share their weather. Returns ``variable``,
    ``n_posts``, ``n_days``, ``coefficient`` and ``std_error``; a value without a unique solution is null.

    A day is taken out of a group's products by arithmetic, so the posts are
    read once, whatever the number of days.
    """
    names = ["polarity", *variables]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    rows = at_place_and_hour(observations.dropna(subset=names)).withColumn("day", F.floor(F.col("created_ms") / DAY_MS))
    keys = [F.col(c) for c in PLACE_AND_HOUR]
    moments = rows.groupingSets([[*keys, F.col("day")], keys], *keys, F.col("day")).agg(
        F.grouping_id().alias("whole"), F.count(F.lit(1)).alias("n"), *[F.avg(a).alias(f"mean_{a}") for a in names],
        *[_products(a, b).alias(f"{a}_{b}") for a, b in pairs])
    whole = moments.where("whole > 0").select(*PLACE_AND_HOUR, F.col("n").alias("all_n"), *[F.col(f"mean_{a}").alias(f"all_{a}") for a in names],
                                              *[F.col(f"{a}_{b}").alias(f"all_{a}_{b}") for a, b in pairs])
    days = moments.where("whole = 0").join(whole, PLACE_AND_HOUR)
    apart = lambda a: F.col(f"all_{a}") - F.col(f"mean_{a}")
    weight = F.coalesce(F.try_divide(F.col("all_n") * F.col("n"), F.col("all_n") - F.col("n")), F.lit(0.0))
    share = F.col("n") / F.col("all_n")  # a group's own products are added once, spread over its days
    sums = days.groupBy("day").agg(
        F.sum("n").alias("n"), *[F.sum(F.col(f"{a}_{b}") + weight * apart(a) * apart(b)).alias(f"out_{a}_{b}") for a, b in pairs],
        *[F.sum(F.col(f"all_{a}_{b}") * share).alias(f"in_{a}_{b}") for a, b in pairs]).collect()  # one row for each day

    def matrix(row, prefix: str) -> np.ndarray:
        full = np.zeros((len(names), len(names)))
        for a, b in pairs:
            full[names.index(a), names.index(b)] = full[names.index(b), names.index(a)] = row[f"{prefix}_{a}_{b}"]
        return full

    total = sum((matrix(row, "in") for row in sums), np.zeros((len(names),) * 2))
    fitted = _solve(total)
    without = [_solve(total - matrix(row, "out")) for row in sums]
    errors = None
    if len(sums) > 1 and all(b is not None for b in without):
        errors = np.sqrt((len(sums) - 1) / len(sums) * ((without - np.mean(without, axis=0)) ** 2).sum(axis=0))
    at = lambda values, i: None if values is None else float(values[i])
    return observations.sparkSession.createDataFrame(
        [(v, sum(row.n for row in sums), len(sums), at(fitted, i), at(errors, i)) for i, v in enumerate(variables)],
        "variable string, n_posts bigint, n_days bigint, coefficient double, std_error double")


def activity_drivers(posts: DataFrame, grid: DataFrame, variables=tuple(VARIABLES)) -> DataFrame:
    """How much of the number of posts at a place the hour of the day and the weather explain.

    ``posts`` has lat, lon and created_ms, ``grid`` is pivoted. A case is a grid
    point with a post at any time, in a cycle with complete weather there.
    Numbers and weather are taken as deviations from the point's means. Returns
    for the factors ``hour``, ``weather`` and ``both``: ``n_cases`` and ``r2``,
    null where the numbers of posts never deviate.
    """
    point = ["iy", "ix"]
    counted = at_place_and_hour(posts).groupBy(*point, "cycle").agg(F.count(F.lit(1)).alias("n_posts"))
    lines = lambda name: F.when(F.col(name) == F.floor(name), F.col(name)).try_cast("int")  # a point off the whole degrees is nearest to nothing
    cases = (grid.dropna(subset=list(variables)).where(F.pmod(F.unix_millis("cycle"), F.lit(CYCLE_MS)) == 0)
             .select(lines("lat").alias("iy"), lines("lon").alias("ix"), cycle_index(F.unix_millis("cycle")).alias("cycle"), *variables)
             .join(counted.select(*point).distinct(), point, "left_semi").join(counted, [*point, "cycle"], "left")
             .withColumn("n_posts", F.coalesce("n_posts", F.lit(0)).cast("double")))
    around = Window.partitionBy(*point)  # as many rows as there are cycles
    hours = range(6, 24, 6)
    terms = cases.select(*[(F.col(c) - F.avg(c).over(around)).alias(c) for c in ["n_posts", *variables]],
                         *[(cycle_hour("cycle") == h).cast("double").alias(f"hour_{h}") for h in hours])
    names = terms.columns
    sums = terms.agg(F.count(F.lit(1)).alias("n_cases"), *[_products(a, b).alias(f"{a}-{b}") for i, a in enumerate(names) for b in names[i:]]).first()
    products = np.array([[sums[f"{a}-{b}" if names.index(a) <= names.index(b) else f"{b}-{a}"] for b in names] for a in names])

    def explained(chosen: list[int]) -> float | None:
        if products[0, 0] <= 0:
            return None
        spread = np.sqrt(np.diag(products)[chosen])
        spread[spread == 0] = 1.0
        scaled = products[np.ix_(chosen, chosen)] / np.outer(spread, spread)
        along = products[chosen, 0] / spread
        return float(np.clip(along @ np.linalg.pinv(scaled, rcond=1e-10, hermitian=True) @ along / products[0, 0], 0, 1))

    weather, hour = list(range(1, len(variables) + 1)), list(range(len(variables) + 1, len(names)))
    return posts.sparkSession.createDataFrame(
        [(name, sums.n_cases, explained(chosen)) for name, chosen in (("hour", hour), ("weather", weather), ("both", weather + hour))],
        "factor string, n_cases bigint, r2 double")


def forecast_error(predicted: DataFrame) -> DataFrame:
    """Compare predicted with observed polarity in every forecast cycle.

    Takes rows with ``created_ms``, ``polarity`` and ``predicted_polarity``; those without a
    prediction take no part. Returns ``cycle``, ``n_posts``, both means, ``error`` (predicted less
    observed) and ``std_error``, the error to expect from so few posts by chance; null for one post.
    """
    # Nulls drop out of the sums. A filter on the prediction would move below the network's layers
    # and repeat them for every path through the network.
    apart = F.col("predicted_polarity") - F.col("polarity")
    used = predicted.where("created_ms is not null").select(
        forecast_cycle("created_ms").alias("cycle"), "polarity", "predicted_polarity", apart.alias("apart"))
    value = lambda name: F.when(F.col("apart").isNotNull(), F.col(name))
    return used.groupBy("cycle").agg(
        F.count("apart").alias("n_posts"), F.avg(value("polarity")).alias("mean_polarity"),
        F.avg(value("predicted_polarity")).alias("mean_predicted"), F.avg("apart").alias("error"),
        (F.stddev_samp("apart") / F.sqrt(F.count("apart"))).alias("std_error")).where("n_posts > 0")
