"""Readers for the raw input tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

POST_FEED_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("feed", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("created_ms", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("geo", POINT),
    T.StructField("place", T.ArrayType(T.ArrayType(POINT))),
])

LINES_SCHEMA = T.StructType([
    T.StructField("batch_time", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

HAPPINESS_POINTS_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("cycle", T.LongType()),
    T.StructField("polarity", T.DoubleType()),
])

OBSERVATIONS_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

WEATHER_GRID_SCHEMA = T.StructType([
    T.StructField("cycle", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("variable", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS = {
    "post_feed": POST_FEED_SCHEMA,
    "emo_lines": LINES_SCHEMA,
    "geo_lines": LINES_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "happiness_points": HAPPINESS_POINTS_SCHEMA,
    "observations": OBSERVATIONS_SCHEMA,
    "weather_grid": WEATHER_GRID_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of one Parquet file or folder per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
