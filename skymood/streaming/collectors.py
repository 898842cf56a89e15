"""Collectors: land the live feed as text lines or as a table of raw deliveries.

All are stateless append queries. The file sink records every committed
batch in its metadata log next to the checkpoint, so a restart after a stop
neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymood.functions.geo import EUROPE, Box, encode_geo_line
from skymood.functions.lexicon import ALL_TERMS
from skymood.functions.text import flatten_text
from skymood.operators.posts import filter_box, filter_language, filter_terms, locate, union_feeds
from skymood.streaming.source import start


def emoticon_lines(feed: DataFrame, terms=ALL_TERMS, langs=("en",)) -> DataFrame:
    """English posts holding a tracked term, flattened to one ``line`` each."""
    kept = filter_terms(filter_language(feed, langs), terms)
    return kept.select(flatten_text("raw_text").alias("line"))


def geo_lines(feed: DataFrame, box: Box = EUROPE, langs=("en",)) -> DataFrame:
    """English posts located inside the box as ``lat, lon, created_ms, text``
    plus the collected ``line`` ``lat,lon,created_ms,text``."""
    located = filter_box(locate(filter_language(feed, langs).where(F.col("raw_text").isNotNull())), box)
    rows = located.select("lat", "lon", "created_ms",
                          flatten_text("raw_text", commas=True).alias("text"))
    return rows.withColumn("line", encode_geo_line("lat", "lon", "created_ms", "text"))


def collect_emoticon_posts(feed: DataFrame, path: str, checkpoint: str, interval: str = "5 minutes",
                           available_now: bool = False) -> StreamingQuery:
    """Start the emoticon collector: English posts with a tracked term, one text line each."""
    writer = emoticon_lines(feed).select(F.col("line").alias("value")).writeStream.format("text")
    return start(writer.outputMode("append"), checkpoint, interval, available_now, path)


def collect_geo_posts(feed: DataFrame, path: str, checkpoint: str, box: Box = EUROPE,
                      interval: str = "5 minutes", available_now: bool = False) -> StreamingQuery:
    """Start the located collector: English posts inside the box as ``lat,lon,created_ms,text``
    lines."""
    writer = geo_lines(feed, box).select(F.col("line").alias("value")).writeStream.format("text")
    return start(writer.outputMode("append"), checkpoint, interval, available_now, path)


def collect_parallel_feeds(feeds: list[DataFrame], path: str, checkpoint: str, interval: str = "5 minutes",
                           available_now: bool = False) -> StreamingQuery:
    """Start collecting several feeds at once into one table of raw deliveries: every row of every
    feed, repeats included, with all columns."""
    return start(union_feeds(*feeds).writeStream.format("parquet").outputMode("append"), checkpoint, interval, available_now, path)
