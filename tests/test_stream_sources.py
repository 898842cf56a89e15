"""The feed stream reads landed JSON as well as Parquet, and collectors land
exactly the batch rule's lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skymood.session import fresh_work_path
from skymood.sources.tables import POST_FEED_SCHEMA
from skymood.streaming import collectors
from skymood.streaming.source import read_post_stream, run

T0 = dt.datetime(2026, 10, 5)


def test_json_landing_to_emoticon_lines(spark):
    # Made-up posts for the test, with a replay, an off-form tag and a null text.
    rows = [(1, 1, T0, 1, 1, "en", "nice :)\r\nday", None, None),
            (1, 2, T0, 1, 1, "en", "nice :)\r\nday", None, None),
            (2, 1, T0, 2, 1, "EN", "loud :)", None, None),
            (3, 1, T0, 3, 1, "en", "plain", None, None),
            (4, 1, T0, 4, 1, "en", None, None, None),
            (5, 1, T0, 5, 1, "en", "\U0001F622 sad, really", (50.0, 1.0), None)]
    landing = fresh_work_path(spark, "landing")
    spark.createDataFrame(rows, POST_FEED_SCHEMA).coalesce(1).write.json(landing)
    out, ck = fresh_work_path(spark, "lines"), fresh_work_path(spark, "ck")
    run(collectors.collect_emoticon_posts(read_post_stream(spark, landing, "json"), out, ck, available_now=True))
    assert sorted(r.value for r in spark.read.text(out).collect()) == [
        "nice :) day", "nice :) day", "\U0001F622 sad, really"]
    geo_out, geo_ck = fresh_work_path(spark, "geo"), fresh_work_path(spark, "ck")
    run(collectors.collect_geo_posts(read_post_stream(spark, landing, "json"), geo_out, geo_ck, available_now=True))
    assert [r.value for r in spark.read.text(geo_out).collect()] == ["50.0,1.0,5,\U0001F622 sad  really"]
    # A second run over the same checkpoint adds nothing.
    run(collectors.collect_emoticon_posts(read_post_stream(spark, landing, "json"), out, ck, available_now=True))
    assert spark.read.text(out).count() == 3
    assert spark.read.text(out).where(F.col("value").contains("\n")).count() == 0
