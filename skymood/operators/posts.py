"""Operators on the delivered post feed: locate, filter, sample, label, land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.functions.geo import EUROPE, Box, approximate_location, in_box
from skymood.functions.lexicon import ALL_TERMS, NEGATIVE_TERMS, POSITIVE_TERMS
from skymood.functions.text import contains_any, emoticon_label

def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union of several feeds (batch or streaming); repeats stay."""
    if not feeds:
        raise ValueError("no feeds given")
    out = feeds[0]
    for other in feeds[1:]:
        out = out.unionByName(other)
    return out


def locate(posts: DataFrame) -> DataFrame:
    """Add ``lat``, ``lon`` and ``located_by`` from ``geo`` and ``place``."""
    loc = approximate_location("geo", "place")
    return (posts.withColumn("_loc", loc)
            .withColumn("lat", F.col("_loc.lat"))
            .withColumn("lon", F.col("_loc.lon"))
            .withColumn("located_by", F.col("_loc.located_by"))
            .drop("_loc"))


def filter_language(posts: DataFrame, langs=("en",)) -> DataFrame:
    """Keep posts whose tag equals one of ``langs`` exactly; null fails."""
    return posts.where(F.col("lang").isin(list(langs)))


def filter_terms(posts: DataFrame, terms=ALL_TERMS, text_col: str = "raw_text") -> DataFrame:
    """Keep posts whose text holds any tracked term (case-sensitive substring)."""
    return posts.where(contains_any(text_col, terms))


def filter_box(located: DataFrame, box: Box = EUROPE) -> DataFrame:
    """Keep located posts inside the box, edges included; null location fails."""
    return located.where(in_box("lat", "lon", box))


def sample_posts(posts: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep every delivery of a post or none, decided by a seeded hash of post_id.

    Membership depends only on ``post_id``, ``fraction`` and ``seed``: replays
    give the same sample and a larger fraction keeps a superset.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    scale = float(1 << 53)
    u = F.pmod(F.xxhash64(F.col("post_id"), F.lit(seed)), F.lit(1 << 53)).cast("double") / F.lit(scale)
    return posts.where(u < F.lit(fraction))


def label_by_emoticon(df: DataFrame, text_col: str = "raw_text",
                      positive=POSITIVE_TERMS, negative=NEGATIVE_TERMS) -> DataFrame:
    """Add ``label`` (1.0 positive, 0.0 negative); drop mixed and unmarked texts."""
    return (df.where(F.col(text_col).isNotNull())
            .withColumn("label", emoticon_label(text_col, positive, negative))
            .where(F.col("label").isNotNull()))


def emoticon_class(text_col: str = "raw_text") -> F.Column:
    """'positive', 'negative', 'mixed' or 'none' for a text."""
    pos, neg = contains_any(text_col, POSITIVE_TERMS), contains_any(text_col, NEGATIVE_TERMS)
    return (F.when(pos & neg, "mixed").when(pos, "positive").when(neg, "negative")
            .otherwise("none"))


def earliest_delivery(posts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per post_id: ``columns`` of its earliest delivery (earliest
    received_at, then smallest feed), ``first_received_at`` and ``deliveries``.

    Uses ``min`` over a struct ordered by (received_at, feed), which Spark
    aggregates partially before the shuffle, so a post replayed millions of
    times costs one row per map task rather than one huge group.
    """
    payload = F.struct(F.col("received_at").alias("_r"), F.col("feed").alias("_f"),
                       *[F.col(c) for c in columns])
    grouped = posts.groupBy("post_id").agg(F.min(payload).alias("_first"),
                                           F.count(F.lit(1)).alias("deliveries"))
    return grouped.select("post_id", *[F.col(f"_first.{c}").alias(c) for c in columns],
                          F.col("_first._r").alias("first_received_at"),
                          F.col("_first._f").alias("first_feed"), "deliveries")


def reject_reason() -> F.Column:
    """Why a delivered row cannot be landed, or null when it can."""
    return (F.when(F.col("post_id").isNull(), "null_post_id")
            .when(F.col("created_ms").isNull(), "null_created_ms")
            .when(F.col("raw_text").isNull(), "null_raw_text"))


LANDED_COLUMNS = ["created_ms", "lang", "raw_text", "lat", "lon"]


def land_posts(feed: DataFrame) -> DataFrame:
    """Deduplicated posts keyed by post_id from the valid rows of the feed."""
    valid = locate(feed.where(reject_reason().isNull()))
    landed = earliest_delivery(valid, LANDED_COLUMNS)
    return landed.select("post_id", *LANDED_COLUMNS, "first_received_at", "deliveries")


def rejected_posts(feed: DataFrame) -> DataFrame:
    """Rows of the feed that cannot be landed, with the reason."""
    return (feed.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull()))


def land_partial(feed: DataFrame, columns=LANDED_COLUMNS) -> DataFrame:
    """Landed rows of a slice of the feed, keeping ``first_feed`` for merging."""
    valid = locate(feed.where(reject_reason().isNull()))
    return earliest_delivery(valid, columns)


def merge_landed(partials: DataFrame, keep_batch: bool = False, columns=LANDED_COLUMNS) -> DataFrame:
    """Combine landed partials that cover *disjoint* slices of the feed.

    Keeps the earliest first delivery (then smallest feed) and adds delivery
    counts, so the result is the landed table of all slices together, in the
    partial layout (``first_feed`` kept; with ``keep_batch`` also the latest
    ``batch_id``), ready to merge again.
    """
    payload = F.struct(F.col("first_received_at").alias("_r"), F.col("first_feed").alias("_f"),
                       *[F.col(c) for c in columns])
    extra = [F.max("batch_id").alias("batch_id")] if keep_batch else []
    grouped = partials.groupBy("post_id").agg(F.min(payload).alias("_first"),
                                              F.sum("deliveries").alias("deliveries"), *extra)
    return grouped.select("post_id", *[F.col(f"_first.{c}").alias(c) for c in columns],
                          F.col("_first._r").alias("first_received_at"),
                          F.col("_first._f").alias("first_feed"),
                          F.col("deliveries").cast("bigint").alias("deliveries"),
                          *(["batch_id"] if keep_batch else []))


def count_deliveries(feed: DataFrame) -> DataFrame:
    """Valid rows of the feed per delivery (post, feed and time), repeats counted in ``copies``."""
    return (feed.where(reject_reason().isNull()).groupBy("post_id", "feed", "received_at")
            .agg(F.count(F.lit(1)).alias("copies")))


def merge_deliveries(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deliveries of both tables; one that is in both was landed again and counts once."""
    return (known.unionByName(incoming).groupBy("post_id", "feed", "received_at")
            .agg(F.max("copies").alias("copies")))
