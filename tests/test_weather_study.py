"""Weather studies against direct computation on small made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skymood.operators import weather_study
from skymood.plans import located

VARIABLES = weather_study.VARIABLES
START_MS = 1_791_158_400_000  # a midnight, UTC
HOUR_MS = 3_600_000


@pytest.fixture(scope="module")
def made():
    """Observations at three grid points over five days, some without weather."""
    rng = np.random.default_rng(7)
    n = 400
    table = pd.DataFrame({"lat": rng.choice([50.2, 51.9, 60.0], n), "lon": rng.choice([-0.4, 3.1], n),
                          "created_ms": START_MS + rng.integers(0, 5 * 24 * HOUR_MS, n)})
    table["temperature"] = 280 + 5 * (table.lat > 55) + rng.standard_normal(n)
    table["pressure"] = 101_000 + 300 * rng.standard_normal(n)
    table["humidity"] = 70 + 0.01 * (table.pressure - 101_000) + rng.standard_normal(n)
    table["polarity"] = 0.5 + 0.05 * (table.temperature - 282) - 0.2 * (table.lat > 55) + 0.1 * rng.standard_normal(n)
    for i, v in enumerate(VARIABLES):
        table.loc[table.index % 20 == i, v] = None
    table["place"] = (table.lat + 0.5) // 1 * 1000 + (table.lon + 0.5) // 1
    table["hour"] = table.created_ms // (6 * HOUR_MS) % 4
    return table


def frame(spark, table):
    columns = ["lat", "lon", "created_ms", "polarity", *VARIABLES]
    rows = [tuple(None if pd.isna(x) else x for x in row) for row in table[columns].astype(object).itertuples(index=False)]
    return spark.createDataFrame(rows, "lat double, lon double, created_ms long, polarity double, temperature double, pressure double, humidity double")


def deviations(table, columns):
    return table[columns] - table.groupby(["place", "hour"])[columns].transform("mean")


def test_anomalies_equal_direct_deviations(spark, made):
    got = {row.variable: row for row in weather_study.anomaly_correlation(frame(spark, made)).collect()}
    shifted = made.copy()
    shifted.loc[shifted.place == shifted.place[0], VARIABLES] += 500.0
    moved = {row.variable: row for row in weather_study.anomaly_correlation(frame(spark, shifted)).collect()}
    for v in VARIABLES:
        used = made[made[v].notna()]
        apart = deviations(used, ["polarity", v])
        assert (got[v].n_posts, got[v].n_groups) == (len(used), len(used.groupby(["place", "hour"])))
        assert np.isclose(got[v].r_raw, used["polarity"].corr(used[v])) and np.isclose(got[v].r_anomaly, apart["polarity"].corr(apart[v]))
        assert np.isclose(moved[v].r_anomaly, got[v].r_anomaly) and not np.isclose(moved[v].r_raw, got[v].r_raw)
    empty = weather_study.anomaly_correlation(frame(spark, made[:0])).collect()
    assert [(r.variable, r.n_posts, r.n_groups, r.r_raw, r.r_anomaly) for r in empty] == [(v, 0, 0, None, None) for v in VARIABLES]


def test_weather_effect_equals_refitting_without_each_day(spark, made):
    used = made.dropna().reset_index(drop=True)

    def fit(table):
        apart = deviations(table, ["polarity", *VARIABLES])
        return np.linalg.lstsq(apart[VARIABLES].to_numpy(), apart["polarity"].to_numpy(), rcond=None)[0]

    days = used.created_ms // (24 * HOUR_MS)
    without = np.array([fit(used[days != day]) for day in days.unique()])
    errors = np.sqrt((len(without) - 1) / len(without) * ((without - without.mean(axis=0)) ** 2).sum(axis=0))
    got = weather_study.weather_effect(frame(spark, made)).collect()
    assert [(r.variable, r.n_posts, r.n_days) for r in got] == [(v, len(used), 5) for v in VARIABLES]
    assert np.allclose([r.coefficient for r in got], fit(used), rtol=1e-6)
    assert np.allclose([r.std_error for r in got], errors, rtol=1e-6)
    one_day = weather_study.weather_effect(frame(spark, made[made.created_ms < START_MS + 24 * HOUR_MS])).first()
    assert one_day.coefficient is not None and one_day.std_error is None
    assert weather_study.weather_effect(frame(spark, made.assign(humidity=7.0))).first().coefficient is None
    assert weather_study.weather_effect(frame(spark, made[:0])).first().n_posts == 0


def test_lags_read_neighbouring_cycles_and_skip_gaps(spark):
    cycles = [0, 1, 2, 4, 5, 6]  # the fourth one is missing
    grid = spark.createDataFrame([(dt.datetime.fromtimestamp(START_MS / 1000 + c * 21600), 50.0, 3.0, float(c), 10.0 * c, None if c == 1 else 1.0)
                                  for c in cycles], "cycle timestamp, lat double, lon double, temperature double, pressure double, humidity double")
    around = {(r.cycle.timestamp() - START_MS / 1000) / 21600: (r.temperature_0, r.temperature_1, r.temperature_2)
              for r in weather_study.neighbouring_cycles(grid).collect()}
    assert around[1] == (0, 1, 2) and around[2] == (1, 2, None) and around[3] == (2, None, 4) and around[-1] == (None, None, 0)
    posts = weather_study.neighbouring_cycles(grid).withColumn("polarity", F.coalesce("temperature_1", F.lit(0.0)) / 10)
    got = {(r.variable, r.cycle_offset): (r.n_posts, r.r) for r in weather_study.lagged_correlation(posts).collect()}
    assert len(got) == 9 and got["temperature", 0][0] == got["temperature", 1][0] == 2 and np.isclose(got["temperature", -1][1], 1)
    assert got["humidity", 0] == (1, None)


def test_activity_is_split_between_hour_and_weather(spark):
    rng = np.random.default_rng(2)
    cycles = pd.DataFrame([(c, lat, *(rng.standard_normal(3) * [5, 300, 9] + [280, 101_000, 70])) for c in range(40) for lat in (50, 51, 52)],
                          columns=["c", "lat", *VARIABLES])
    cycles["n"] = rng.poisson(1 + 2 * (cycles.c % 4 == 2) + 0.2 * (cycles.temperature - 280).clip(0))
    cycles.loc[cycles.lat == 52, "n"] = 0
    grid = spark.createDataFrame([(dt.datetime.fromtimestamp(START_MS / 1000 + r.c * 21600), float(r.lat), 3.0, r.temperature, r.pressure, r.humidity)
                                  for r in cycles.itertuples()], "cycle timestamp, lat double, lon double, temperature double, pressure double, humidity double")
    posts = spark.createDataFrame([(r.lat + 0.2, 2.9, START_MS + r.c * 6 * HOUR_MS + 5) for r in cycles.itertuples() for _ in range(r.n)],
                                  "lat double, lon double, created_ms long")
    used = cycles[cycles.lat < 52]
    columns = ["n", *VARIABLES]
    apart = used[columns] - used.groupby("lat")[columns].transform("mean")
    hours = np.stack([used.c % 4 == h for h in range(4)], axis=1).astype(float)
    y = apart["n"].to_numpy()

    def r2(*parts):
        x = np.column_stack([np.ones(len(y)), *parts])
        return 1 - ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum() / ((y - y.mean()) ** 2).sum()

    got = {r.factor: (r.n_cases, r.r2) for r in weather_study.activity_drivers(posts, grid).collect()}
    want = {"hour": r2(hours), "weather": r2(apart[VARIABLES]), "both": r2(hours, apart[VARIABLES])}
    assert all(got[k][0] == len(used) and np.isclose(got[k][1], want[k]) for k in want)
    assert weather_study.activity_drivers(posts.limit(0), grid).first().r2 is None


def test_forecast_errors_equal_direct_means(spark, made):
    rows = frame(spark, made).withColumn("predicted_polarity", F.when(F.rint(F.col("temperature")) % 7 != 0, F.col("temperature") / 560))
    used = made[made.temperature.notna() & (made.temperature.round() % 7 != 0)]
    apart = (used.temperature / 560 - used.polarity).groupby(used.created_ms // (6 * HOUR_MS))
    got = {int(r.cycle.timestamp()) // 21600: r for r in weather_study.forecast_error(rows).collect()}
    assert {c: r.n_posts for c, r in got.items()} == apart.size().to_dict()
    for cycle, row in got.items():
        assert np.isclose(row.error, apart.mean()[cycle]) and np.isclose(row.error, row.mean_predicted - row.mean_polarity)
        assert row.std_error is None if row.n_posts == 1 else np.isclose(row.std_error, apart.sem()[cycle])
    assert weather_study.forecast_error(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_studies_of_the_tables(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    raw = {r.variable: r for r in located.weather_anomaly_correlation(spark, folder).collect()}
    obs = located.build_observations(spark, folder).toPandas()
    for v, row in raw.items():
        assert row.n_posts == obs[v].notna().sum() and np.isclose(row.r_raw, obs["polarity"].corr(obs[v]))
    lags = located.lagged_weather_correlation(spark, folder).toPandas()
    assert len(lags) == 9 and (lags.groupby("variable").n_posts.nunique() == 1).all() and lags.r.abs().max() <= 1
    effect = located.weather_effect_significance(spark, folder).collect()
    assert all(r.n_posts == len(obs.dropna()) and r.std_error > 0 for r in effect)
    errors = located.mood_forecast_error(spark, folder).toPandas()
    assert errors.n_posts.sum() == len(obs.dropna()) and errors.mean_predicted.between(0, 1).all()
    drivers = {r.factor: r.r2 for r in located.posting_activity_drivers(spark, folder).collect()}
    assert 0 <= max(drivers["hour"], drivers["weather"]) <= drivers["both"] + 1e-12 <= 1
