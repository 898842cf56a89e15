"""Running stream jobs cope with a growing weather grid and with posts dated in the future."""

from __future__ import annotations

import datetime as dt

from skymood.session import fresh_work_path
from skymood.sources.tables import POST_FEED_SCHEMA
from skymood.streaming import jobs
from skymood.streaming.source import read_post_stream, run

T0, T0_MS = dt.datetime(2026, 10, 5), 1791158400000
HOUR = dt.timedelta(hours=1)
HOUR_MS = 3600 * 1000


def landed_one_by_one(spark, created):
    """A stream with one made-up post per file and micro-batch, created at the given hours and received hourly."""
    landing = fresh_work_path(spark, "landing")
    for n, hours in enumerate(created, 1):
        post = (n, 1, T0 + n * HOUR, T0_MS + hours * HOUR_MS, 1, "en", "made up", (50.0, 1.0), None)
        spark.createDataFrame([post], POST_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    return read_post_stream(spark, landing, max_files_per_trigger=1)


def test_weather_join_sees_cycles_added_while_it_runs(spark):
    grid, temperatures = fresh_work_path(spark, "grid"), [280.0, 281.0]

    def read_grid():
        added = len(temperatures)
        row = (T0 + (2 - added) * 6 * HOUR, 50.0, 1.0, "Temperature_surface", temperatures.pop(0))
        spark.createDataFrame([row], "cycle timestamp, lat double, lon double, variable string, value double") \
            .write.mode("append").parquet(grid)
        return spark.read.parquet(grid)

    out, checkpoint = fresh_work_path(spark, "weather"), fresh_work_path(spark, "ck")
    run(jobs.stream_join_weather(landed_one_by_one(spark, [0, 7]), read_grid, out, checkpoint, available_now=True))
    assert {r.post_id: r.temperature for r in jobs.read_post_weather(spark, out).collect()} == {1: 280.0, 2: 281.0}


def test_post_dated_in_the_future_makes_no_other_late(spark):
    ahead = 24 * 3650
    out, checkpoint = fresh_work_path(spark, "cycles"), fresh_work_path(spark, "ck")
    run(jobs.stream_posts_per_cycle(landed_one_by_one(spark, [ahead, 1, 2]), out, checkpoint, available_now=True))
    counts = {r.cycle: r.n_rows for r in jobs.read_posts_per_cycle(spark, out).collect()}
    assert counts == {T0: 2, T0 + ahead * HOUR: 1}
