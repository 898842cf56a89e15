"""Feed operators on hand-built deliveries, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skymood.operators import feeds, posts
from skymood.operators.corpus import assign_split
from skymood.operators.weather_join import join_weather
from skymood.sources.tables import POST_FEED_SCHEMA

T0 = dt.datetime(2026, 10, 5, 0, 0)


def _feed(spark, rows):
    full = []
    for r in rows:
        post_id, feed, minutes, text = r[:4]
        geo = r[4] if len(r) > 4 else None
        full.append((post_id, feed, T0 + dt.timedelta(minutes=minutes), 1791158400000 + minutes * 60000,
                     7, "en", text, geo, None))
    return spark.createDataFrame(full, POST_FEED_SCHEMA)


# Made-up deliveries for the test: replays, a null text and a null feed.
ROWS = [
    (1, 1, 5, "a :)", (50.0, 1.0)), (1, 2, 1, "a :)", (50.0, 1.0)), (1, 2, 1, "a :)", (50.0, 1.0)),
    (2, 3, 2, "b"), (2, 3, 2, "b"), (3, 1, 0, None), (4, None, 3, "d :("), (4, 1, 3, "d :("),
    (5, 4, 9, "e"),
]


def test_land_posts_and_partials(spark):
    df = _feed(spark, ROWS)
    landed = {r.post_id: r for r in posts.land_posts(df).collect()}
    assert set(landed) == {1, 2, 4, 5}
    assert landed[1].deliveries == 3 and landed[1].first_received_at == T0 + dt.timedelta(minutes=1)
    assert landed[1].lat == 50.0
    assert landed[2].deliveries == 2
    assert [r.reason for r in posts.rejected_posts(df).collect()] == ["null_raw_text"]
    left, right = df.where("received_at < '2026-10-05 00:02:30'"), df.where("received_at >= '2026-10-05 00:02:30'")
    merged = posts.merge_landed(posts.land_partial(left).unionByName(posts.land_partial(right)))
    columns = posts.land_posts(df).columns
    assert sorted(map(tuple, merged.select(columns).collect())) == sorted(map(tuple, posts.land_posts(df).collect()))


def test_feed_overlap_against_brute_force(spark):
    df = _feed(spark, ROWS)
    got = {(r.feed_a, r.feed_b): r.shared_posts for r in feeds.feed_overlap(df).collect()}
    by_feed = {}
    for r in ROWS:
        if r[1] is not None:
            by_feed.setdefault(r[1], set()).add(r[0])
    want = {(a, b): len(by_feed[a] & by_feed[b]) for a in by_feed for b in by_feed if a < b}
    assert got == want


def test_delivery_summary(spark):
    got = {r.feed: tuple(r)[1:] for r in feeds.feed_delivery_summary(_feed(spark, ROWS)).collect()}
    assert got[2] == (2, 1, 0, 1)
    assert got[3] == (2, 1, 1, 1)
    assert got[None] == (1, 1, 0, 0)
    assert got[4] == (1, 1, 1, 0)


def test_sample_posts_is_stable_and_nested(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("post_id"))
    small = {r.post_id for r in posts.sample_posts(df, 0.1, 7).collect()}
    big = {r.post_id for r in posts.sample_posts(df.repartition(3), 0.3, 7).collect()}
    assert small <= big
    assert abs(len(small) - 500) <= 4 * (5000 * 0.09) ** 0.5 + 1
    assert posts.sample_posts(df, 1.0, 7).count() == 5000
    with pytest.raises(ValueError):
        posts.sample_posts(df, 0.0)


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("line_no"))
    a = {r.line_no: r.part for r in assign_split(df, ["line_no"], seed=5).collect()}
    b = {r.line_no: r.part for r in assign_split(df.repartition(7), ["line_no"], seed=5).collect()}
    assert a == b and len(a) == 3000
    n_test = sum(1 for p in a.values() if p == "test")
    assert abs(n_test - 300) <= 4 * (3000 * 0.09) ** 0.5 + 1


def test_join_weather_nearest_point_and_nulls(spark):
    cycle = dt.datetime(2026, 10, 5, 0, 0)
    grid = spark.createDataFrame([
        (cycle, 50.0, 1.0, "Temperature_surface", 280.0),
        (cycle, 50.0, 1.0, "Temperature_surface", 280.0),
        (cycle, 50.0, 1.0, "Pressure_surface", 100000.0),
        (cycle, 50.0, 1.0, "Pressure_surface", 100100.0),
        (cycle, 50.0, 359.0, "Relative_humidity_height_above_ground", 70.0),
        (cycle, 50.0, 2.0, "Temperature_surface", None),
    ], "cycle timestamp, lat double, lon double, variable string, value double")
    ms = 1791158400000 + 3600000
    rows = spark.createDataFrame([
        (1, 50.4, 1.5, ms), (2, 49.5, 0.6, ms), (3, 50.0, -0.6, ms), (4, 50.0, 1.0, ms + 6 * 3600000),
        (5, None, None, ms), (6, 50.0, 2.2, ms), (7, 50.0, 0.5, ms),
    ], "id int, lat double, lon double, created_ms long")
    got = {r.id: (r.temperature, r.pressure, r.humidity) for r in join_weather(rows, grid).collect()}
    assert got[1] == (None, None, None)
    assert got[2] == (280.0, 100100.0, None)
    assert got[3] == (None, None, 70.0)
    assert got[4] == (None, None, None)
    assert got[5] == (None, None, None)
    assert got[6] == (None, None, None)
    assert got[7] == (280.0, 100100.0, None)
    merged = join_weather(rows, grid, broadcast_limit_rows=0)
    assert {r.id: (r.temperature, r.pressure, r.humidity) for r in merged.collect()} == got
    with pytest.raises(ValueError):
        join_weather(rows.withColumn("humidity", F.lit(1.0)), grid)


def test_posts_without_a_place_spread_over_the_weather_join(spark):
    grid = spark.createDataFrame([(dt.datetime(2026, 10, 5), 50.0, 1.0, "Temperature_surface", 280.0)],
                                 "cycle timestamp, lat double, lon double, variable string, value double")
    posts = spark.range(4000).selectExpr("cast(null as double) as lat", "cast(null as double) as lon", "1791158400000 + id as created_ms")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_weather(posts, grid, broadcast_limit_rows=0)
        sizes = [r["count"] for r in joined.where("temperature is null").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(sizes) == 4000 and max(sizes) < 1000
