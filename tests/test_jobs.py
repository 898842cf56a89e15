"""Production jobs over paths: round trips and idempotent reruns."""

from __future__ import annotations

import pytest

import datetime as dt

from pyspark.sql import functions as F

from skymood import jobs, landing
from skymood.landing import read_landed
from skymood.operators.posts import land_posts
from skymood.session import fresh_work_path
from skymood.sources.sinks import write_csv
from skymood.sources.tables import POST_FEED_SCHEMA

T0 = dt.datetime(2026, 10, 5)


def _feed(spark, rows):
    return spark.createDataFrame(
        [(p, f, T0 + dt.timedelta(seconds=s), 1791158400000 + s, 1, "en", t, None, None) for p, f, s, t in rows],
        POST_FEED_SCHEMA)


def test_csv_export_round_trip(spark):
    df = spark.createDataFrame([(51.5, -0.1, "2015122618", 0.25), (1e-4, 2.0, "1969123118", 1.0)],
                               "lat double, lon double, cycle string, polarity double")
    path = fresh_work_path(spark, "csv")
    write_csv(df, path, single_file=True)
    back = spark.read.schema(df.schema).csv(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def _land(spark, out, rows):
    source = fresh_work_path(spark, "feed")
    _feed(spark, rows).write.parquet(source)
    jobs.land_post_feed(spark, source, out)
    return sorted(map(tuple, read_landed(spark, out).collect()))


# Made-up deliveries for the tests: post, feed, second of arrival, text.
EARLY = [(1, 1, 5, "a"), (1, 2, 1, "a"), (2, 1, 3, None), (3, 3, 2, "c")]
LATE = [(3, 1, 8, "c2"), (4, 1, 9, "d"), (5, 1, 9, None)]


def test_landing_again_or_in_any_order_changes_nothing(spark):
    whole = _land(spark, fresh_work_path(spark, "landed"), EARLY + LATE)
    assert whole == sorted(map(tuple, land_posts(_feed(spark, EARLY + LATE)).collect()))
    for halves in ((EARLY, LATE), (LATE, EARLY)):
        out = fresh_work_path(spark, "landed")
        _land(spark, out, halves[0])
        assert _land(spark, out, halves[1]) == whole
        assert _land(spark, out, EARLY[1:]) == whole
        assert read_landed(spark, out, "quarantine").count() == 2


def test_failed_landing_loses_nothing(spark, monkeypatch):
    out = fresh_work_path(spark, "landed")
    before = _land(spark, out, EARLY)
    write, calls = landing.write_parquet, []

    def fail_last(frame, path, *more):
        calls.append(path)
        if len(calls) == 4:
            raise OSError("disk full")
        write(frame, path, *more)

    monkeypatch.setattr(landing, "write_parquet", fail_last)
    with pytest.raises(OSError):
        _land(spark, out, LATE)
    monkeypatch.undo()
    assert sorted(map(tuple, read_landed(spark, out).collect())) == before
    assert len(_land(spark, out, LATE)) == 3


def test_small_delivery_leaves_other_buckets_alone(spark):
    out = fresh_work_path(spark, "landed")
    bucket = 1 << landing.BUCKET_BITS
    _land(spark, out, [(day * bucket + i, 1, i, "x") for day in range(5) for i in range(1, 4)])
    before = set(landing._Store(spark, out).folders.items())
    assert len(_land(spark, out, [(3 * bucket + 2, 2, 0, "earlier"), (3 * bucket + 9, 1, 0, "new")])) == 16
    changed = {key for key, _ in set(landing._Store(spark, out).folders.items()) - before}
    assert changed == {("posts", 3), ("deliveries", 3), ("quarantine", None)}


def test_notices_hold_when_posts_arrive_again(spark):
    out = fresh_work_path(spark, "landed")
    bucket = 1 << landing.BUCKET_BITS
    point = {"lat": 1.0, "lon": 2.0}
    # Made-up posts of two authors; the last one arrives after the notices.
    posts = [(p, 1, T0, 1791158400000, user, "en", "t", point, None)
             for p, user in ((1, 7), (2, 7), (bucket, 7), (bucket + 1, 8), (5 * bucket, 8), (2 * bucket, 7))]
    feed = lambda rows: spark.createDataFrame(rows, POST_FEED_SCHEMA)
    landing.land(spark, feed(posts[:-1]), out)
    notices = lambda deleted, removed: (spark.createDataFrame([(p,) for p in deleted], "post_id long"),
                                        spark.createDataFrame(removed, "user_id long, up_to_post_id long"))
    untouched = landing._Store(spark, out).folders["posts", 5]
    landing.apply_notices(spark, *notices([2, 2, 2 * bucket + 5, None], [(7, 1), (7, bucket), (99, 1), (8, 0)]), out)
    landing.apply_notices(spark, *notices([2 * bucket], [(7, 1)]), out)
    assert landing._Store(spark, out).folders["posts", 5] == untouched
    want = [(1, None), (bucket, None), (bucket + 1, 1.0), (5 * bucket, 1.0)]
    for _ in range(2):
        assert sorted((r.post_id, r.lat) for r in read_landed(spark, out).collect()) == want
        landing.land(spark, feed(posts), out)


def test_notices_are_worked_out_once(spark):
    out, worked_out = fresh_work_path(spark, "landed"), spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(number):
        worked_out.add(1)
        return number

    # Made-up posts with a negative id, which is in a bucket of its own, and rows that can't be landed.
    posts = [(p, 1, T0, made, 7, "en", text, {"lat": 1.0, "lon": 2.0}, None)
             for p, made, text in ((-5, 1, "t"), (3, 1, "t"), (4, 1, "t"), (None, 1, "t"), (1 << 60, None, "t"), (1 << 61, 1, None))]
    landing.land(spark, spark.createDataFrame(posts, POST_FEED_SCHEMA), out)
    assert {key for key in landing._Store(spark, out).folders if key[0] == "posts"} == {("posts", -1), ("posts", 0)}
    deletions = spark.createDataFrame([(3,), (9,)], "id long").select(seen("id").alias("post_id"))
    removals = spark.createDataFrame([(7, -5), (None, 4)], "user_id long, id long").select("user_id", seen("id").alias("up_to_post_id"))
    landing.apply_notices(spark, deletions, removals, out)
    assert sorted((r.post_id, r.lat) for r in read_landed(spark, out).collect()) == [(-5, None), (4, 1.0)]
    # A filter on the ids may call the function a second time for the same row.
    assert worked_out.value <= 2 * 2 + 2
    landing.apply_notices(spark, deletions.limit(0), removals.limit(0), out)
    assert sorted((r.post_id, r.lat) for r in read_landed(spark, out).collect()) == [(-5, None), (4, 1.0)]


def test_notices_before_any_post(spark):
    out = fresh_work_path(spark, "landed")
    none = spark.createDataFrame([], "post_id long"), spark.createDataFrame([], "user_id long, up_to_post_id long")
    landing.apply_notices(spark, *none, out)
    # A made-up post.
    landing.land(spark, spark.createDataFrame([(3, 1, T0, 1, 7, "en", "t", {"lat": 1.0, "lon": 2.0}, None)], POST_FEED_SCHEMA), out)
    landing.apply_notices(spark, *none, out)
    assert [(r.post_id, r.lat) for r in read_landed(spark, out).collect()] == [(3, 1.0)]


def test_map_job_folds_lines_by_file_name(spark):
    export = fresh_work_path(spark, "export")
    # Made-up points of one cell; the second file is longer, and Spark reads it first.
    values = [[1.0], [0.0] * 3]
    for i, polarity in enumerate(values):
        rows = [(50.0, 10.0, 2026100500, p) for p in polarity]
        part = fresh_work_path(spark, "part")
        spark.createDataFrame(rows, "lat double, lon double, cycle bigint, polarity double").coalesce(1).write.csv(part)
        data = spark.read.text(part)
        data.coalesce(1).write.text(f"{export}/file={i}")
    out = fresh_work_path(spark, "map")
    jobs.happiness_map(spark, f"{export}/*", out)
    level = spark.read.parquet(out).first()["level"]
    expected = 0.0
    for p in values[0] + values[1]:
        expected = (expected + p) / 2
    assert level == pytest.approx(expected)


def test_manifest_job(spark):
    lines = fresh_work_path(spark, "lines")
    spark.createDataFrame([("50.0,10.0,1791158400000,made up",), ("junk",)], "value string").write.text(lines)
    out = fresh_work_path(spark, "manifest")
    jobs.weather_file_manifest(spark, [lines], out)
    row = spark.read.parquet(out).first()
    assert row["n_posts"] == 1 and "file=gfs.t" in row["url"]


def test_labelled_corpus_job(spark):
    root = fresh_work_path(spark, "csv-lines")
    # Made-up labelled lines in the six-field quoted layout.
    lines = ['"4","1","d","q","u","fine, thanks"', '"0","2","d","q","u","a ""bad"" day"', '"2","3","d","q","u","meh"',
             'junk']
    spark.createDataFrame([(s,) for s in lines], "value string").coalesce(1).write.text(f"{root}/train.csv")
    spark.createDataFrame([(lines[0],)], "value string").write.text(f"{root}/test.csv")
    jobs.prepare_labelled_corpus(spark, f"{root}/train.csv", f"{root}/test.csv", f"{root}/out")
    train = {tuple(r) for r in spark.read.parquet(f"{root}/out/training").collect()}
    assert train == {("fine, thanks", 1.0), ("a bad day", 0.0)}
    rejects = spark.read.parquet(f"{root}/out/training_rejects").where(F.col("reason") == "no_separator")
    assert rejects.count() == 1
