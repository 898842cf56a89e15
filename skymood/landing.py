"""The landed posts: a table that is updated bucket by bucket.

A bucket holds the posts of about 19 hours, as post ids are ordered by time, so
a delivery touches few of them. Every run writes the buckets it touches to a
folder of its own and, when all are complete, a new list of the folders that
make up the tables. Readers follow the newest complete list: a run that fails
changes nothing. Folders that no list names any more may be deleted. One run
may write at a time.

Feeds also send notices: posts that were deleted, and authors who withdrew the
locations of their posts up to some id. Notices are kept with the table, so
that later landings of the same posts respect them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.operators.posts import (
    LANDED_COLUMNS, count_deliveries, land_partial, merge_deliveries, merge_landed, reject_reason, rejected_posts)
from skymood.sources.sinks import complete_parts, numbered_parts, write_parquet

BUCKET_BITS = 48  # of a post id that count up within a bucket
STORED_COLUMNS = [*LANDED_COLUMNS, "user_id"]
ENTRY = "table string, bucket bigint, folder string"
LIST = "_lists/version="
DELETIONS, REMOVALS = "deletions", "location_removals"


class _Store:
    """The newest list of folders, and what this run adds to it."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output, self.run = spark, output, uuid.uuid4().hex
        folder, prefix = LIST.split("/")
        self.version = max(complete_parts(spark, f"{output}/{folder}", prefix), default=0)
        rows = spark.read.schema(ENTRY).parquet(f"{output}/{LIST}{self.version}").collect() if self.version else []
        self.folders = {(row.table, row.bucket): row.folder for row in rows}  # a row for each bucket
        self.added: dict = {}

    def read(self, table: str, buckets: list | None = None) -> DataFrame | None:
        """Stored rows of some buckets, or of all; None if there are none."""
        paths = [folder for (name, bucket), folder in self.folders.items() if name == table and (buckets is None or bucket in buckets)]
        return self.spark.read.parquet(*(f"{self.output}/{path}" for path in sorted(paths))) if paths else None

    def write(self, table: str, rows: DataFrame, buckets: list | None = None) -> None:
        """Write a table, or the buckets of one that has a post_id."""
        folder = f"{table}/{self.run}"
        if buckets is None:
            write_parquet(rows, f"{self.output}/{folder}")
            self.added[table, None] = folder
            return
        write_parquet(rows.withColumn("bucket", bucket_of("post_id")).hint("rebalance", "bucket"), f"{self.output}/{folder}", ["bucket"])
        written = set(numbered_parts(self.spark, f"{self.output}/{folder}", "bucket="))
        # A bucket may be left without rows.
        self.added |= {(table, bucket): f"{folder}/bucket={bucket}" if bucket in written else None for bucket in buckets}

    def read_new(self, table: str) -> DataFrame:
        """What this run wrote of a table."""
        return self.spark.read.parquet(f"{self.output}/{table}/{self.run}")

    def commit(self) -> None:
        entries = [(*key, folder) for key, folder in (self.folders | self.added).items() if folder]
        write_parquet(self.spark.createDataFrame(entries, ENTRY).coalesce(1), f"{self.output}/{LIST}{self.version + 1}")


def bucket_of(post_id: str) -> F.Column:
    """The bucket that holds a post."""
    return F.shiftright(post_id, BUCKET_BITS)


def _buckets(rows: DataFrame) -> list[int]:
    return [row.bucket for row in rows.select(bucket_of("post_id").cast("bigint").alias("bucket")).distinct().collect()]


def _with(known: DataFrame | None, incoming: DataFrame) -> DataFrame:
    return incoming if known is None else known.unionByName(incoming)


def respect_notices(posts: DataFrame, deletions: DataFrame | None, removals: DataFrame | None) -> DataFrame:
    """Posts without deleted ones, and without the locations that their authors withdrew."""
    if deletions is not None:
        posts = posts.join(deletions.select("post_id").distinct(), "post_id", "left_anti")
    if removals is not None:
        limits = removals.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("up_to_post_id").alias("_limit"))
        withdrawn = F.coalesce(F.col("post_id") <= F.col("_limit"), F.lit(False))
        posts = posts.join(limits, "user_id", "left").withColumns(
            {c: F.when(~withdrawn, F.col(c)) for c in ("lat", "lon")}).drop("_limit")
    return posts


def land(spark: SparkSession, feed: DataFrame, output: str) -> None:
    """Merge deliveries into the posts at ``output``, and quarantine those that can't be landed.

    A post keeps its earliest delivery. Repeated rows of one landing count as
    deliveries each; a delivery that an earlier landing brought already isn't
    counted again, so landing the same rows twice, in any order, changes nothing.
    """
    store = _Store(spark, output)
    incoming = count_deliveries(feed)
    buckets = _buckets(feed.where(reject_reason().isNull()))  # needs no counts
    deliveries = store.read("deliveries", buckets)
    store.write("deliveries", incoming if deliveries is None else merge_deliveries(deliveries, incoming), buckets)
    posts = _with(store.read("posts", buckets), land_partial(feed, STORED_COLUMNS))
    if buckets:
        counts = store.read_new("deliveries").groupBy("post_id").agg(F.sum("copies").alias("deliveries"))
        posts = merge_landed(posts, columns=STORED_COLUMNS).drop("deliveries").join(counts, "post_id")
    store.write("posts", respect_notices(posts, store.read(DELETIONS), store.read(REMOVALS)), buckets)
    store.write("quarantine", _with(store.read("quarantine"), rejected_posts(feed)).distinct())
    store.commit()


def apply_notices(spark: SparkSession, deletions: DataFrame, removals: DataFrame, output: str) -> None:
    """Honour notices on the landed posts, now and in later landings.

    ``deletions`` has ``post_id``; ``removals`` has ``user_id`` and
    ``up_to_post_id``, the last post whose location goes. Notices may come
    before their posts, repeat, or name unknown posts and authors. Only buckets
    with such posts are written anew.
    """
    store = _Store(spark, output)
    deletions = deletions.where(F.col("post_id").isNotNull()).select("post_id")
    store.write(DELETIONS, _with(store.read(DELETIONS), deletions).distinct())
    store.write(REMOVALS, _with(store.read(REMOVALS), removals.select("user_id", "up_to_post_id"))
                .groupBy("user_id").agg(F.max("up_to_post_id").alias("up_to_post_id")))
    # From here on as stored, so that the given tables are worked out once. Posts respect the earlier notices already.
    deletions, removals = store.read_new(DELETIONS), store.read_new(REMOVALS)
    posts = store.read("posts")
    if posts is not None:
        withdrawn = posts.where("lat IS NOT NULL OR lon IS NOT NULL").join(removals, "user_id").where("post_id <= up_to_post_id")
        buckets = _buckets(posts.select("post_id").join(deletions, "post_id", "left_semi").union(withdrawn.select("post_id")))
        if buckets:
            store.write("posts", respect_notices(store.read("posts", buckets), deletions, removals), buckets)
    store.commit()


def read_landed(spark: SparkSession, output: str, table: str = "posts") -> DataFrame:
    """The landed ``posts``, or the ``deliveries`` or ``quarantine`` beside them."""
    rows = _Store(spark, output).read(table)
    if rows is None:
        raise ValueError(f"no {table} at {output}")
    return rows.select("post_id", *LANDED_COLUMNS, "first_received_at", "deliveries") if table == "posts" else rows
