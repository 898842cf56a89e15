"""Statistics over the parallel feeds: overlap, delivery summary, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymood.functions.time import epoch_ms, forecast_cycle
from skymood.operators.posts import emoticon_class, earliest_delivery


def feed_overlap(feed: DataFrame) -> DataFrame:
    """Distinct posts shared by each pair of feeds ``feed_a < feed_b``.

    Each post reduces to the sorted set of feeds that delivered it (at most
    the number of feeds), posts are counted per feed combination, and only
    that small table of combinations is expanded into feed pairs. Pairs of
    present feeds with nothing shared appear with 0.
    """
    per_post = (feed.where(F.col("feed").isNotNull())
                .groupBy("post_id").agg(F.array_sort(F.collect_set("feed")).alias("feeds")))
    combos = per_post.groupBy("feeds").agg(F.count(F.lit(1)).alias("n"))
    pairs = (combos
             .select("n", F.posexplode("feeds").alias("i", "feed_a"), "feeds")
             .select("n", "feed_a", F.explode(F.slice("feeds", F.col("i") + 2, F.size("feeds")))
                     .alias("feed_b")))
    shared = pairs.groupBy("feed_a", "feed_b").agg(F.sum("n").cast("bigint").alias("shared_posts"))
    # Every present feed appears in some combination, so the (small) table of
    # combinations also lists the feeds; the feed table is scanned once.
    feeds = (combos.select(F.explode("feeds").alias("feed")).distinct()
             .agg(F.array_sort(F.collect_list("feed")).alias("all")))
    all_pairs = (feeds.select(F.posexplode("all").alias("i", "feed_a"), "all")
                 .select("feed_a", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("feed_b")))
    return (all_pairs.join(shared, ["feed_a", "feed_b"], "left")
            .select("feed_a", "feed_b", F.coalesce("shared_posts", F.lit(0)).cast("bigint").alias("shared_posts")))


def feed_delivery_summary(feed: DataFrame) -> DataFrame:
    """Per feed value (null its own group): rows, distinct posts, posts no
    other feed value delivered, and exact repeated rows.

    Rows equal in (feed, post_id, received_at) are copies of one delivery, so
    distinct whole rows are counted on that key.
    """
    per_feed_post = (feed.groupBy("feed", "post_id")
                     .agg(F.count(F.lit(1)).alias("n"),
                          F.count_distinct("received_at").alias("nd"),
                          F.max(F.col("received_at").isNull().cast("int")).alias("null_recv")))
    # One row per (feed value, post), so the rows of a post count its feed values.
    joined = per_feed_post.withColumn(
        "n_feed_values", F.count(F.lit(1)).over(Window.partitionBy("post_id")))
    return (joined.groupBy("feed")
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.count("post_id").alias("n_posts"),
                 F.count(F.when((F.col("n_feed_values") == 1) & F.col("post_id").isNotNull(), 1)).alias("n_exclusive"),
                 (F.sum("n") - F.sum(F.col("nd") + F.col("null_recv"))).cast("bigint").alias("n_repeated_rows")))


def late_delivery_report(feed: DataFrame) -> DataFrame:
    """Per creation cycle: rows, rows later than 1 hour and 1 day, max delay."""
    rows = (feed.where(F.col("created_ms").isNotNull() & F.col("received_at").isNotNull())
            .select(forecast_cycle("created_ms").alias("cycle"),
                    (epoch_ms("received_at") - F.col("created_ms")).alias("delay_ms")))
    return rows.groupBy("cycle").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay_ms") > 3600000, 1)).alias("n_late_1h"),
        F.count(F.when(F.col("delay_ms") > 86400000, 1)).alias("n_late_1d"),
        F.max("delay_ms").alias("max_delay_ms"))


def emoticon_share_by_lang(feed: DataFrame) -> DataFrame:
    """Distinct posts (earliest delivery) per language tag by emoticon class.

    Each delivery is classified before the per-post aggregate, so the shuffle
    carries a short class name instead of the post text.
    """
    rows = feed.where(F.col("post_id").isNotNull()).withColumn("cls", emoticon_class("raw_text"))
    classed = earliest_delivery(rows, ["lang", "cls"])
    return classed.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("cls") == "positive", 1)).alias("n_positive"),
        F.count(F.when(F.col("cls") == "negative", 1)).alias("n_negative"),
        F.count(F.when(F.col("cls") == "mixed", 1)).alias("n_mixed"),
        F.count(F.when(F.col("cls") == "none", 1)).alias("n_none"))


def feed_gaps(feed: DataFrame) -> DataFrame:
    """Per feed and clock hour: minutes without a delivery, and posts the feed missed in them.

    Every feed has a row for every UTC hour between the first and the last
    delivery of any feed. A missed post was delivered by another feed in one of
    the silent minutes and by this feed at no time. Rows without a feed or a
    time are left out.
    """
    rows = feed.where(F.col("feed").isNotNull() & F.col("received_at").isNotNull()).select(
        "feed", "post_id", F.floor(epoch_ms("received_at") / 60000).alias("minute"))
    span = rows.agg(F.array_sort(F.collect_set("feed")).alias("feeds"), F.min("minute").alias("lo"), F.max("minute").alias("hi")).first()
    every = F.array(*[F.lit(f) for f in span.feeds]).cast("array<int>")
    first, last = (span.lo // 60, span.hi // 60 + 1) if span.feeds else (0, 0)
    hours = feed.sparkSession.range(first, last).select(F.col("id").alias("hour"), F.explode(every).alias("feed"))
    hour = F.floor(F.col("minute") / 60).alias("hour")
    busy = rows.select("feed", "minute").distinct()
    seen = rows.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(F.collect_set("feed").alias("feeds"))  # as many as feeds at most
    missed = (rows.select("post_id", "minute").distinct().join(seen.where(F.size("feeds") < len(span.feeds)), "post_id")
              .select("post_id", "minute", F.explode(F.array_except(every, "feeds")).alias("feed"))
              .join(busy, ["feed", "minute"], "left_anti").select("feed", hour, "post_id").distinct()
              .groupBy("feed", "hour").agg(F.count(F.lit(1)).alias("missed_posts")))
    heard = busy.groupBy("feed", hour).agg(F.count(F.lit(1)).alias("n_busy"))
    return hours.join(heard, ["feed", "hour"], "left").join(missed, ["feed", "hour"], "left").select(
        "feed", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        (60 - F.coalesce("n_busy", F.lit(0))).cast("int").alias("silent_minutes"), F.coalesce("missed_posts", F.lit(0)).alias("missed_posts"))
