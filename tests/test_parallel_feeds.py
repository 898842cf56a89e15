"""Several feeds collected at once: nothing lost, nothing repeated."""

from __future__ import annotations

import time

from skymood import jobs
from skymood.session import fresh_work_path
from skymood.sources.tables import POST_FEED_SCHEMA, read_table
from skymood.streaming.collectors import collect_parallel_feeds
from skymood.streaming.source import read_feed_streams, run


def collected(spark, path):
    return spark.read.schema(POST_FEED_SCHEMA).parquet(path)


def same_rows(a, b):
    as_text = lambda frame: frame.selectExpr("to_json(struct(*)) AS row", "size(place) AS n")
    return a.count() == b.count() and as_text(a).exceptAll(as_text(b)).count() == 0


def test_restarts_neither_lose_nor_repeat_rows(spark, sf001):
    table = read_table(spark, sf001, "post_feed").persist()
    inputs, output, checkpoint = (fresh_work_path(spark, kind) for kind in ("feeds", "deliveries", "checkpoint"))
    folders = [f"{inputs}/{name}" for name in ("a", "b", "silent")]
    for folder, feed in zip(folders, (1, 2, 99)):
        table.where(f"feed = {feed}").repartition(3).write.parquet(folder)
    # Stopped in the middle: one file of each feed is read at a time.
    query = collect_parallel_feeds(read_feed_streams(spark, folders, max_files_per_trigger=1), output, checkpoint, interval="0 seconds")
    while not query.recentProgress:
        time.sleep(0.1)
    query.stop()
    table.where("feed = 2").limit(50).write.mode("append").parquet(folders[1])  # a replay of old deliveries
    for order in (folders[::-1], folders):  # the second restart finds nothing new
        run(collect_parallel_feeds(read_feed_streams(spark, order), output, checkpoint, available_now=True))
        expected = collected(spark, folders[0]).unionByName(collected(spark, folders[1]))
        assert same_rows(collected(spark, output), expected)
    table.unpersist()


def test_job_takes_several_paths(spark, sf001):
    table = read_table(spark, sf001, "post_feed")
    inputs, output, checkpoint = (fresh_work_path(spark, kind) for kind in ("feeds", "deliveries", "checkpoint"))
    for feed in (3, 4):
        table.where(f"feed = {feed}").write.parquet(f"{inputs}/{feed}")
    jobs.run_stream(spark, "collect-parallel-feeds", [f"{inputs}/4", f"{inputs}/3"], output, checkpoint, interval="0 seconds", timeout_s=15)
    assert same_rows(collected(spark, output), table.where("feed IN (3, 4)"))
