"""Small operators: feed union, line encoding, record decoding, column
dropping and weather vectors from text."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from skymood.functions.geo import encode_geo_line
from skymood.models.sentiment import drop_columns
from skymood.operators.posts import union_feeds
from skymood.plans.weather import weather_from_text
from skymood.streaming.source import parse_post_records


def test_union_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x")], "post_id long, raw_text string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "raw_text string, post_id long")
    assert sorted(tuple(r) for r in union_feeds(a, b, a).collect()) == [(1, "x"), (1, "x"), (1, "x"), (2, "y")]


def test_encode_geo_line(spark):
    df = spark.createDataFrame([(51.5, -0.1, 1451152800000, "hi"), (1.0, 2.0, 3, None)],
                               "lat double, lon double, ms long, t string")
    got = [r.l for r in df.select(encode_geo_line("lat", "lon", "ms", "t").alias("l")).collect()]
    assert got == ["51.5,-0.1,1451152800000,hi", None]


def test_parse_post_records(spark):
    record = {"post_id": 5, "feed": 2, "created_ms": 10, "lang": "en", "raw_text": "a :)",
              "geo": {"lat": 1.0, "lon": 2.0}, "place": [[{"lat": 3.0, "lon": 4.0}]]}
    df = spark.createDataFrame([(json.dumps(record),), ("not json",)], "value string")
    rows = parse_post_records(df).collect()
    assert rows[0].post_id == 5 and rows[0].geo.lat == 1.0 and rows[0].place[0][0].lon == 4.0
    assert rows[1].post_id is None


def test_drop_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert drop_columns(["a", "c"]).transform(df).columns == ["b"]
    assert drop_columns([]).transform(df).columns == ["a", "b", "c"]


def test_weather_from_text(spark):
    df = spark.createDataFrame([("290,1e5,50",), ("290,,50",), ("1,2",)], "value string")
    got = [r.v for r in df.select(weather_from_text().alias("v")).collect()]
    assert list(got[0].toArray()) == [290.0, 100000.0, 50.0] and got[1:] == [None, None]
    assert df.select(weather_from_text().alias("v")).where(F.col("v").isNull()).count() == 2
