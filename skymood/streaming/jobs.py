"""Continuous jobs over the post feed stream.

Sinks are chosen so that a restart from the checkpoint, or a replayed
micro-batch, changes nothing:

* scoring appends through the file sink, whose metadata log commits each batch
  exactly once;
* the weather join, which reads its grid anew for every batch, and stateful
  tables (landed posts, the live map, cycle counts) are written by
  ``foreachBatch`` as one partial per batch id, overwritten on replay, and
  merged when read. Writes cost only the batch, never the whole table; the
  state lives in shared storage rather than executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymood.functions.geo import EUROPE, Box
from skymood.functions.time import forecast_cycle, in_range
from skymood.models.sentiment import score
from skymood.operators.maps import with_map_cell
from skymood.operators.posts import LANDED_COLUMNS, land_partial, locate, merge_landed, rejected_posts
from skymood.operators.weather_join import join_weather
from skymood.sources.sinks import complete_parts, path_exists
from skymood.streaming.source import start

DELIVERY = ["post_id", "feed", "received_at"]
BATCH_COLUMN = "batch_id"


def _write_partial(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's partial under ``path/batch_id=<id>``, replacing it on replay."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _read_partials(spark: SparkSession, path: str, schema: str) -> DataFrame:
    schema = f"{schema}, {BATCH_COLUMN} bigint"
    # Only a folder that isn't there yet is an empty table; a failed read must stop the batch.
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


BASE_FOLDER = "_base"
COMPACT_EVERY = 100


def _latest_base(spark: SparkSession, path: str) -> int | None:
    return max(complete_parts(spark, f"{path}/{BASE_FOLDER}", "upto="), default=None)


def _read_state(spark: SparkSession, path: str, schema: str, upto: int | None = None) -> DataFrame:
    """Partial rows describing the table: the latest compacted base plus the
    partials written after it (up to batch ``upto`` when given).

    Partials live in ``path/batch_id=<id>`` and bases in ``path/_base/upto=<id>``;
    folders starting with ``_`` are invisible to the partial scan, and the batch
    filter prunes the partials folded into the base.
    """
    base_id = _latest_base(spark, path)
    parts = _read_partials(spark, path, schema)
    if upto is not None:
        parts = parts.where(F.col(BATCH_COLUMN) <= upto)
        if base_id is not None and base_id > upto:
            base_id = None
    if base_id is None:
        return parts
    base = (spark.read.parquet(f"{path}/{BASE_FOLDER}/upto={base_id}"))
    return base.unionByName(parts.where(F.col(BATCH_COLUMN) > base_id))


def _maybe_compact(spark: SparkSession, path: str, schema: str, batch_id: int, merge,
                   every: int) -> None:
    """Every ``every`` batches fold the state up to this batch into a new base.

    ``merge`` maps partial rows to partial rows (one per key, ``batch_id`` kept)
    so bases and later partials combine the same way. A replayed batch
    rewrites the same base.
    """
    if every and (batch_id + 1) % every == 0:
        merged = merge(_read_state(spark, path, schema, upto=batch_id))
        merged.write.mode("overwrite").parquet(f"{path}/{BASE_FOLDER}/upto={batch_id}")


# --- deduplication within a delay --------------------------------------------

DEDUP_SCHEMA = "post_id bigint, feed int, received_at timestamp"
HOUR_MS = 3600 * 1000


def _earliest_per_post(batch: DataFrame) -> DataFrame:
    """Earliest delivery (then smallest feed) of each post in a static frame."""
    order = F.struct(F.col("received_at"), F.col("feed"))
    return (batch.where(F.col("post_id").isNotNull()).groupBy("post_id")
            .agg(F.min_by("feed", order).alias("feed"), F.min("received_at").alias("received_at")))


def stream_dedup_posts(feed: DataFrame, path: str, checkpoint: str, delay_ms: int = HOUR_MS,
                       **trigger) -> StreamingQuery:
    """Keep each post's earliest delivery and drop its later deliveries that
    arrive within ``delay_ms`` of a delivery already kept.

    The feed arrives in ``received_at`` order. Per micro-batch: take each
    post's earliest delivery in the batch (partially aggregated, so a post
    replayed many times costs little), then anti-join against the posts kept
    by earlier batches during the last ``delay_ms``. Kept rows go to
    ``batch_id=<id>/hi=<latest received ms>``: the lookup prunes by ``hi`` and
    reads only batches that reach into the delay, so the state consulted is
    bounded by the delay; a replayed batch rewrites its own folder.
    """
    spark = feed.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = _earliest_per_post(batch).persist()
        try:
            ms = F.unix_millis("received_at")
            lo, hi = firsts.agg(F.min(ms), F.max(ms)).first()
            if lo is None:
                return
            seen = (_read_partials(spark, path, f"{DEDUP_SCHEMA}, hi bigint")
                    .where((F.col(BATCH_COLUMN) < batch_id) & (F.col("hi") >= lo - delay_ms))
                    .where(ms >= F.lit(lo - delay_ms)).select("post_id"))
            kept = firsts.join(seen, "post_id", "left_anti")
            kept.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}/hi={hi}")
        finally:
            firsts.unpersist()

    return start(feed.select(*DELIVERY).writeStream.foreachBatch(write), checkpoint, **trigger)


def read_dedup_posts(spark: SparkSession, path: str) -> DataFrame:
    """The deliveries kept by ``stream_dedup_posts``."""
    return _read_partials(spark, path, DEDUP_SCHEMA).select(*DELIVERY)


# --- stateless enrichment ----------------------------------------------------

def stream_score_sentiment(feed: DataFrame, model: PipelineModel, path: str, checkpoint: str,
                           **trigger) -> StreamingQuery:
    """Score each delivery as it arrives with a model loaded once."""
    scored = score(feed.select(*DELIVERY, "raw_text"), model)
    writer = (scored.select(*DELIVERY, "polarity", "prediction")
              .writeStream.format("parquet").outputMode("append"))
    return start(writer, checkpoint, path=path, **trigger)


WEATHER_SCHEMA = ("post_id bigint, feed int, received_at timestamp, cycle timestamp, temperature double, "
                  "pressure double, humidity double")


def stream_join_weather(feed: DataFrame, read_grid: Callable[[], DataFrame], path: str, checkpoint: str,
                        **trigger) -> StreamingQuery:
    """Attach the weather grid to each delivery as it arrives.

    ``read_grid`` is called for every micro-batch, so forecast cycles that are
    added to the grid while the job runs reach the posts that follow.
    """
    located = locate(feed).select(*DELIVERY, "created_ms", "lat", "lon")

    def write(batch: DataFrame, batch_id: int) -> None:
        joined = join_weather(batch, read_grid())
        _write_partial(joined.select(*DELIVERY, forecast_cycle("created_ms").alias("cycle"),
                                     "temperature", "pressure", "humidity"), path, batch_id)

    return start(located.writeStream.foreachBatch(write), checkpoint, **trigger)


def read_post_weather(spark: SparkSession, path: str) -> DataFrame:
    """The deliveries with weather written by ``stream_join_weather``."""
    return _read_partials(spark, path, WEATHER_SCHEMA).drop(BATCH_COLUMN)


# --- windowed counts ---------------------------------------------------------

def stream_posts_per_cycle(feed: DataFrame, path: str, checkpoint: str, lateness: str = "1 day",
                           compact_every: int = COMPACT_EVERY, **trigger) -> StreamingQuery:
    """Deliveries per 6-hour creation window, late rows tolerated up to ``lateness``.

    Window state is dropped once the watermark passes it. The watermark follows
    the creation time, but never beyond the time of receipt: a post dated in the
    future counts in its own cycle and makes no other post late. Each batch's
    updated counts are written as a partial; the newest partial of a window and
    cycle holds its count.
    """
    created = F.timestamp_millis("created_ms")
    events = (feed.where(F.col("created_ms").isNotNull() & in_range("created_ms"))
              .select(forecast_cycle("created_ms").alias("cycle"), F.least(created, "received_at").alias("seen_at"))
              .withWatermark("seen_at", lateness))
    counts = events.groupBy(F.window("seen_at", "6 hours"), "cycle").agg(F.count(F.lit(1)).alias("n_rows"))

    spark = feed.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_partial(batch.select(F.col("window.start").alias("seen_from"), "cycle", "n_rows"), path, batch_id)
        _maybe_compact(spark, path, CYCLE_PARTIAL_SCHEMA, batch_id, _latest_counts, compact_every)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return start(writer, checkpoint, **trigger)


CYCLE_PARTIAL_SCHEMA = "seen_from timestamp, cycle timestamp, n_rows bigint"


def _latest_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("seen_from", "cycle").agg(F.max_by("n_rows", BATCH_COLUMN).alias("n_rows"),
                                                   F.max(BATCH_COLUMN).alias(BATCH_COLUMN))


def read_posts_per_cycle(spark: SparkSession, path: str) -> DataFrame:
    """The latest count of every cycle written by ``stream_posts_per_cycle``."""
    latest = _latest_counts(_read_state(spark, path, CYCLE_PARTIAL_SCHEMA))
    return latest.groupBy("cycle").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))


# --- landed posts ------------------------------------------------------------

LANDED_PARTIAL_SCHEMA = ("post_id bigint, created_ms bigint, lang string, raw_text string, lat double, "
                         "lon double, first_received_at timestamp, first_feed int, deliveries bigint")


def stream_land_post_feed(feed: DataFrame, path: str, checkpoint: str, compact_every: int = COMPACT_EVERY,
                          **trigger) -> StreamingQuery:
    """Merge each micro-batch into the posts table keyed by post_id.

    Each batch lands its valid rows as a partial (earliest delivery and
    delivery count per post) and its invalid rows, with a reason, into the
    quarantine. Reading the table merges the partials.
    """
    spark = feed.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write_partial(land_partial(batch), f"{path}/posts", batch_id)
            _write_partial(rejected_posts(batch).select(*DELIVERY, "reason"), f"{path}/quarantine", batch_id)
        finally:
            batch.unpersist()
        _maybe_compact(spark, f"{path}/posts", LANDED_PARTIAL_SCHEMA, batch_id, _merge_landed_partials,
                       compact_every)

    return start(feed.writeStream.foreachBatch(write), checkpoint, **trigger)


def _merge_landed_partials(parts: DataFrame) -> DataFrame:
    return merge_landed(parts, keep_batch=True)


def read_landed_posts(spark: SparkSession, path: str) -> DataFrame:
    """The posts table maintained by ``stream_land_post_feed``."""
    parts = _read_state(spark, f"{path}/posts", LANDED_PARTIAL_SCHEMA)
    return merge_landed(parts).select("post_id", *LANDED_COLUMNS, "first_received_at", "deliveries")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected deliveries of ``stream_land_post_feed`` with their reasons."""
    return _read_partials(spark, f"{path}/quarantine", f"{DEDUP_SCHEMA}, reason string").drop(BATCH_COLUMN)


# --- live happiness map ------------------------------------------------------

MAP_PARTIAL_SCHEMA = "cycle timestamp, cell_y int, cell_x int, n_posts bigint, polarity_sum double"


def stream_happiness_grid(feed: DataFrame, model: PipelineModel, path: str, checkpoint: str,
                          box: Box = EUROPE, compact_every: int = COMPACT_EVERY, **trigger) -> StreamingQuery:
    """Mean polarity per creation cycle and map cell, updated per micro-batch.

    Every delivery counts. Each batch adds its per-cell count and polarity
    sum as a partial, so no row is ever dropped for lateness and the state
    lives in storage.
    """
    located = locate(feed.where((F.col("lang") == "en") & F.col("raw_text").isNotNull()
                                & F.col("created_ms").isNotNull()))
    cells = with_map_cell(located, box=box).where("in_map")
    spark = feed.sparkSession
    scored = score(cells.select("created_ms", "raw_text", "cell_y", "cell_x"), model)

    def write(batch: DataFrame, batch_id: int) -> None:
        agg = (batch.groupBy(forecast_cycle("created_ms").alias("cycle"), "cell_y", "cell_x")
               .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("polarity").alias("polarity_sum")))
        _write_partial(agg, path, batch_id)
        _maybe_compact(spark, path, MAP_PARTIAL_SCHEMA, batch_id, _sum_cells, compact_every)

    return start(scored.writeStream.foreachBatch(write), checkpoint, **trigger)


def _sum_cells(parts: DataFrame) -> DataFrame:
    return parts.groupBy("cycle", "cell_y", "cell_x").agg(
        F.sum("n_posts").cast("bigint").alias("n_posts"), F.sum("polarity_sum").alias("polarity_sum"),
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN))


def read_happiness_grid(spark: SparkSession, path: str) -> DataFrame:
    """The live map maintained by ``stream_happiness_grid``."""
    total = _sum_cells(_read_state(spark, path, MAP_PARTIAL_SCHEMA))
    return total.select("cycle", "cell_y", "cell_x", "n_posts",
                        (F.col("polarity_sum") / F.col("n_posts")).alias("level"))

