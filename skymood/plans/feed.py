"""Jobs over the delivered post feed (``post_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions.geo import EUROPE, Box, grid_cell
from skymood.functions.lexicon import ALL_TERMS
from skymood.functions.text import (
    clean_text, flatten_text, model_terms, reduce_features)
from skymood.functions.time import cycle_key, forecast_cycle
from skymood.operators import accounts, feeds as feed_ops
from skymood.operators import posts as post_ops
from skymood.operators.maps import with_map_cell
from skymood.operators.weather_join import join_weather
from skymood.sources.tables import read_table

DELIVERY = ["post_id", "feed", "received_at"]


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_feed")


def approximate_location(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery with one point: its exact point, else the mean of its place's first ring, and
    which one was used."""
    return post_ops.locate(_feed(spark, folder)).select(*DELIVERY, "lat", "lon", "located_by")


def filter_english_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries tagged exactly 'en', as the collectors' language filter keeps them."""
    return post_ops.filter_language(_feed(spark, folder)).select(*DELIVERY)


def filter_europe_posts(spark: SparkSession, folder: str, box: Box = EUROPE) -> DataFrame:
    """Deliveries whose approximate location lies in the box (Europe by default), edges included."""
    located = post_ops.locate(_feed(spark, folder))
    return post_ops.filter_box(located, box).select(*DELIVERY, "lat", "lon")


def filter_emoticon_posts(spark: SparkSession, folder: str, terms=ALL_TERMS) -> DataFrame:
    """Deliveries whose text holds a tracked emoticon term, as the emoticon collector's term filter
    keeps them."""
    return post_ops.filter_terms(_feed(spark, folder), terms).select(*DELIVERY)


def sample_posts(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible sample of whole posts, decided by a seeded hash of post_id."""
    return post_ops.sample_posts(_feed(spark, folder), fraction, seed).select(*DELIVERY)


def label_feed_by_emoticon(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries labelled 1.0 or 0.0 from the emoticons in their text; mixed and unmarked texts
    drop."""
    return post_ops.label_by_emoticon(_feed(spark, folder)).select(*DELIVERY, "label")


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of feeds, how many distinct posts both delivered."""
    return feed_ops.feed_overlap(_feed(spark, folder))


def feed_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows, distinct posts, posts only it delivered, and replayed copies."""
    return feed_ops.feed_delivery_summary(_feed(spark, folder))


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation cycle: how many deliveries arrived over an hour or a day late, and the worst
    delay, to size stream watermarks."""
    return feed_ops.late_delivery_report(_feed(spark, folder))


def feed_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and hour: silent minutes and the posts that only other feeds delivered in them, to
    spot feeds that disconnected."""
    return feed_ops.feed_gaps(_feed(spark, folder))


def emoticon_share_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Per language tag: distinct posts with positive, negative, mixed or no emoticons."""
    return feed_ops.emoticon_share_by_lang(_feed(spark, folder))


def post_forecast_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery's 6-hourly forecast cycle, as a timestamp and as yyyyMMddHH text."""
    feed = _feed(spark, folder).where(F.col("created_ms").isNotNull())
    return feed.select(*DELIVERY, forecast_cycle("created_ms").alias("cycle"),
                       cycle_key("created_ms").alias("cycle_key"))


def grid_cells_for_posts(spark: SparkSession, folder: str, origin=(33.0, -27.0), step: float = 0.25,
                         rows: int = 161, cols: int = 289) -> DataFrame:
    """Each located delivery's nearest point of a regular weather grid (row and column index, and
    whether it is inside)."""
    located = post_ops.locate(_feed(spark, folder)).where(F.col("lat").isNotNull())
    iy, ix = grid_cell("lat", "lon", origin, step)
    with_cells = located.select(*DELIVERY, iy.alias("iy"), ix.alias("ix"))
    inside = F.coalesce(F.col("iy").between(0, rows - 1) & F.col("ix").between(0, cols - 1), F.lit(False))
    return with_cells.withColumn("in_grid", inside)


def mercator_cells_for_posts(spark: SparkSession, folder: str, box: Box = EUROPE) -> DataFrame:
    """Each located delivery's 100 km Mercator map cell and whether it lies on the map."""
    located = post_ops.locate(_feed(spark, folder))
    return with_map_cell(located, box=box).select(*DELIVERY, "cell_y", "cell_x", "in_map")


def flatten_post_text(spark: SparkSession, folder: str) -> DataFrame:
    """Post texts flattened to one line, in both collected line formats."""
    return _feed(spark, folder).select(*DELIVERY, flatten_text("raw_text").alias("flat_text"),
                                       flatten_text("raw_text", commas=True).alias("flat_geo_text"))


def reduce_text_features(spark: SparkSession, folder: str) -> DataFrame:
    """Post texts lower-cased with links, mentions and stretched letters reduced: the first
    cleaning stage of the sentiment features."""
    return _feed(spark, folder).select(*DELIVERY, reduce_features("raw_text").alias("reduced"))


def clean_post_text(spark: SparkSession, folder: str) -> DataFrame:
    """Post texts cleaned to the letters-and-digits text the sentiment model tokenises."""
    return _feed(spark, folder).select(*DELIVERY, clean_text("raw_text").alias("clean"))


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The sentiment model's terms per delivery: tokens of the cleaned text without English stop
    words."""
    return _feed(spark, folder).select(*DELIVERY, model_terms("raw_text").alias("tokens"))


def land_post_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated posts table: one row per valid post_id from its earliest delivery, with the
    delivery count."""
    return post_ops.land_posts(_feed(spark, folder))


def find_automated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that mostly post one text pattern with changing numbers, links or mentions, to keep
    them out of the mood map and the weather study."""
    return accounts.find_automated_accounts(_feed(spark, folder))


def locate_posts_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Posts without a location, each with the place of the same author's located post closest in
    time, to gain data for the weather study."""
    return accounts.locate_by_author(_feed(spark, folder))


def join_posts_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery with the weather at its nearest whole-degree point and cycle."""
    located = post_ops.locate(_feed(spark, folder)).select(*DELIVERY, "created_ms", "lat", "lon")
    joined = join_weather(located, read_table(spark, folder, "weather_grid"))
    return joined.select(*DELIVERY, forecast_cycle("created_ms").alias("cycle"),
                         "temperature", "pressure", "humidity")
