"""What an account's posts tell about it: whether it is automated, and where it was when a post has no location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymood.functions.text import clean_text
from skymood.operators.posts import earliest_delivery, locate, reject_reason

HOUR_MS = 3_600_000
LONGEST_GAP_MS = 24 * HOUR_MS


def text_pattern(text: str) -> F.Column:
    """The cleaned text without its digits: equal for posts that differ in numbers, links or mentions."""
    return F.trim(F.regexp_replace(F.regexp_replace(clean_text(text), "[0-9]", ""), " +", " "))


def find_automated_accounts(feed: DataFrame, least_posts: int = 20, least_share: float = 0.5) -> DataFrame:
    """Accounts with at least ``least_posts`` posts of which ``least_share`` or more have one pattern.

    Returns ``user_id``, ``n_posts``, the most frequent ``pattern`` (then the
    first in alphabetical order) and ``n_pattern_posts``. Posts whose pattern is
    empty, as in other scripts, count in ``n_posts`` only. Posts are counted by
    account and pattern before they meet, so a busy account costs no more than others.
    """
    valid = feed.where(reject_reason().isNull() & F.col("user_id").isNotNull())
    posts = earliest_delivery(valid.withColumn("pattern", text_pattern("raw_text")), ["user_id", "pattern"])
    counts = posts.groupBy("user_id", "pattern").agg(F.count(F.lit(1)).alias("n"))
    ranked = F.when(F.col("pattern") != "", F.struct((-F.col("n")).alias("rarity"), "pattern"))
    accounts = counts.groupBy("user_id").agg(F.sum("n").alias("n_posts"), F.min(ranked).alias("top"))
    found = accounts.select("user_id", "n_posts", "top.pattern", (-F.col("top.rarity")).alias("n_pattern_posts"))
    return found.where((F.col("n_posts") >= least_posts) & (F.col("n_pattern_posts") >= least_share * F.col("n_posts")))


def locate_by_author(feed: DataFrame, longest_gap_ms: int = LONGEST_GAP_MS) -> DataFrame:
    """Estimate where posts without a location were written: where their author's closest located post was.

    One row for each post without a location: ``post_id``, ``source_post_id``,
    its ``lat`` and ``lon``, and ``gap_ms`` between the two; null without a
    source at most ``longest_gap_ms`` away. Ties go to the earlier source, then to the smaller id.

    An account's posts are handled hour by hour. Each hour also gets the last
    source before it and the first after it, so a busy account is spread over many tasks.
    """
    posts = earliest_delivery(locate(feed.where(reject_reason().isNull())), ["created_ms", "user_id", "lat", "lon"])
    source = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    usable = source & F.col("user_id").isNotNull()
    place = ["lat", "lon"]
    posts = posts.select("post_id", "user_id", F.floor(F.col("created_ms") / HOUR_MS).alias("hour"), F.col("created_ms").alias("at"), (~source).alias("wanted"),
                         F.when(usable, F.struct("created_ms", (-F.col("post_id")).alias("minus_id"), *place)).alias("before"),
                         F.when(usable, F.struct("created_ms", "post_id", *place)).alias("after"))
    hours = posts.groupBy("user_id", "hour").agg(F.max("before").alias("before"), F.min("after").alias("after"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")  # a row for each hour with a post
    guests = hours.select("user_id", "hour", F.max("before").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                          F.min("after").over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    guest = lambda at, kept, other: guests.where(F.col(kept).isNotNull()).select(
        F.lit(None).cast("bigint").alias("post_id"), "user_id", "hour", F.lit(at).cast("bigint").alias("at"), F.lit(False).alias("wanted"),
        kept, F.lit(None).cast(posts.schema[other].dataType).alias(other))
    rows = posts.unionByName(guest(-2 ** 63, "before", "after")).unionByName(guest(2 ** 63 - 1, "after", "before"))
    own = Window.partitionBy("user_id", "hour")
    near = rows.select("post_id", "at", "wanted", F.max("before").over(own.orderBy("at")).alias("before"),
                       F.min("after").over(own.orderBy(F.desc("at"))).alias("after")).where("wanted")
    back, ahead = F.col("at") - F.col("before.created_ms"), F.col("after.created_ms") - F.col("at")
    earlier = F.struct((-F.col("before.minus_id")).alias("post_id"), "before.lat", "before.lon", back.alias("gap"))
    later = F.struct("after.post_id", "after.lat", "after.lon", ahead.alias("gap"))
    closest = F.when(back.isNotNull() & (ahead.isNull() | (back <= ahead)), earlier).when(ahead.isNotNull(), later)
    near = near.select("post_id", closest.alias("source")).withColumn("source", F.when(F.col("source.gap") <= longest_gap_ms, F.col("source")))
    return near.select("post_id", F.col("source.post_id").alias("source_post_id"), "source.lat", "source.lon", F.col("source.gap").alias("gap_ms"))
