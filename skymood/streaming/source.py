"""Streaming sources and the run loop shared by all stream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skymood.sources.tables import POST_FEED_SCHEMA


def read_post_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The post feed landed as files under ``path`` (Parquet or JSON lines),
    read as an unbounded stream with the declared schema; new files are picked
    up in arrival order."""
    reader = spark.readStream.schema(POST_FEED_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_feed_streams(spark: SparkSession, paths: list[str], fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> list[DataFrame]:
    """A stream for each feed's landing folder, in order of their paths.

    A checkpoint knows its inputs by their order, so a restart may list them in
    any order, but a feed that is added or removed needs a new checkpoint.
    """
    return [read_post_stream(spark, path, fmt, max_files_per_trigger) for path in sorted(paths)]


def parse_post_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode JSON post records held in a string or binary ``value`` column
    (for example from a message queue) into the declared feed schema."""
    decoded = F.from_json(F.col(value_col).cast("string"), POST_FEED_SCHEMA)
    return records.select(decoded.alias("_post")).select("_post.*")


def start(writer: DataStreamWriter, checkpoint: str, interval: str = "5 minutes",
          available_now: bool = False, path: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint, on a processing-time trigger or, for
    catch-up runs, once over everything available."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(path) if path is not None else writer.start()


def run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait until the query ends or the timeout passes, then stop it gracefully.

    Stopping does not drain; the checkpoint replays an unfinished micro-batch
    on restart, and every sink here makes that replay harmless.
    """
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
