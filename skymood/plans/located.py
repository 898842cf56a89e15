"""Jobs over the collected located lines (``geo_lines``): parse, score, add
weather, export and map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions.forecast import DEFAULT_FILTER_URL
from skymood.functions.geo import EUROPE, Box
from skymood.functions.time import cycle_key, cycle_number, forecast_cycle
from skymood.models.sentiment import score
from skymood.operators.maps import mean_map, with_map_cell
from skymood.operators import weather_study
from skymood.operators.weather_join import forecast_files, join_weather
from skymood.plans.sentiment import emoticon_model
from skymood.plans.weather import score_weather, weather_model
from skymood.sources import lines as line_parsers
from skymood.sources.tables import read_table
from skymood.sources.weather import pivot_weather_grid as _pivot

WEATHER = ["temperature", "pressure", "humidity"]


def parse_geo_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct collected located lines parsed into latitude, longitude, creation time and text."""
    return line_parsers.parse_geo_lines(read_table(spark, folder, "geo_lines"))


def geo_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The located lines that cannot be parsed, with the first failing check and their count, for a
    quarantine table."""
    return line_parsers.geo_line_rejects(read_table(spark, folder, "geo_lines"))


def count_geo_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every collected located line, repeats and malformed lines included."""
    return read_table(spark, folder, "geo_lines").agg(F.count(F.lit(1)).alias("n_lines"))


def weather_file_manifest(spark: SparkSession, folder: str, box: Box = EUROPE,
                          prefix: str = DEFAULT_FILTER_URL) -> DataFrame:
    """Distinct cycles the parsed posts need, with their file address."""
    return forecast_files(parse_geo_lines(spark, folder), box, prefix)


def with_weather(spark: SparkSession, folder: str, posts: DataFrame) -> DataFrame:
    """Parsed posts plus temperature, pressure and humidity (nulls when absent)."""
    return join_weather(posts, read_table(spark, folder, "weather_grid"))


def export_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed located post with the weather at its place and forecast cycle, for the weather
    export."""
    joined = with_weather(spark, folder, parse_geo_lines(spark, folder))
    return joined.select("lat", "lon", "created_ms", *WEATHER)


def scored_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed posts with the emoticon model's polarity."""
    return score(parse_geo_lines(spark, folder), emoticon_model(spark, folder))


def export_happiness(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed located post with its forecast cycle and emoticon-model polarity, for the
    happiness export."""
    scored = scored_posts(spark, folder)
    return scored.select("lat", "lon", cycle_key("created_ms").alias("cycle"), "polarity")


def build_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One observation per parsed post: place, time, polarity and weather."""
    joined = with_weather(spark, folder, scored_posts(spark, folder))
    return joined.select("lat", "lon", "created_ms", "polarity", *WEATHER)


def weather_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per cycle: parsed posts with complete, partial or no weather, to spot missing grid files and
    off-grid posts."""
    joined = with_weather(spark, folder, parse_geo_lines(spark, folder))
    present = sum(F.col(c).isNotNull().cast("int") for c in WEATHER)
    return (joined.select(forecast_cycle("created_ms").alias("cycle"), present.alias("k"))
            .groupBy("cycle").agg(F.count(F.lit(1)).alias("n_posts"),
                                  F.count(F.when(F.col("k") == 3, 1)).alias("n_complete"),
                                  F.count(F.when(F.col("k").between(1, 2), 1)).alias("n_partial"),
                                  F.count(F.when(F.col("k") == 0, 1)).alias("n_none")))


def posts_per_cycle_cell(spark: SparkSession, folder: str, box: Box = EUROPE) -> DataFrame:
    """Parsed located posts per forecast cycle and 100 km map cell."""
    cells = with_map_cell(parse_geo_lines(spark, folder), box=box).where("in_map")
    return (cells.groupBy(cycle_key("created_ms").alias("cycle"), "cell_y", "cell_x")
            .agg(F.count(F.lit(1)).alias("n_posts")))


def happiness_map_from_posts(spark: SparkSession, folder: str, box: Box = EUROPE) -> DataFrame:
    """Mean polarity per cycle and map cell, straight from the collected posts."""
    scored = scored_posts(spark, folder).select(
        "lat", "lon", cycle_number("created_ms").alias("cycle"), "polarity")
    cells = with_map_cell(scored, box=box).where("in_map")
    return mean_map(cells)


def weather_sentiment_by_cell(spark: SparkSession, folder: str, box: Box = EUROPE) -> DataFrame:
    """Per forecast cycle and 100 km map cell: observations, mean polarity and
    the mean temperature, pressure and humidity they were written in.

    Built from the observations (parsed located posts, scored and joined to
    the grid), so mood and weather are compared where and when posts were
    written; weather means skip posts without weather.
    """
    obs = build_observations(spark, folder).withColumn("cycle", cycle_number("created_ms"))
    cells = with_map_cell(obs, box=box).where("in_map")
    return cells.groupBy("cycle", "cell_y", "cell_x").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("polarity").alias("mean_polarity"),
        *[F.avg(c).alias(f"mean_{c}") for c in WEATHER])


def weather_anomaly_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of polarity with the weather, raw and as deviations from what is usual at the
    place and hour: whether mood follows the weather or only where and when people post."""
    return weather_study.anomaly_correlation(build_observations(spark, folder))


def lagged_weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of polarity with the weather of the previous, the same and the next forecast
    cycle, to test whether mood follows the weather or the forecast."""
    around = weather_study.neighbouring_cycles(_pivot(read_table(spark, folder, "weather_grid")))
    metrics = [(None, c) for c in around.columns if c not in ("cycle", "lat", "lon")]
    return weather_study.lagged_correlation(join_weather(scored_posts(spark, folder), around, metrics=metrics, pivoted=True))


def weather_effect_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Joint effect of temperature, pressure and humidity on polarity, with errors that respect that
    posts of one day share weather."""
    return weather_study.weather_effect(build_observations(spark, folder))


def posting_activity_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the number of located posts the time of day explains, and how much the weather."""
    return weather_study.activity_drivers(parse_geo_lines(spark, folder), _pivot(read_table(spark, folder, "weather_grid")))


def mood_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per forecast cycle: how far the mood predicted from the forecast was from that of the posts
    written then, and the error that chance alone would give. Only posts with complete weather count."""
    predicted = score_weather(build_observations(spark, folder), weather_model(spark, folder))
    return weather_study.forecast_error(predicted)
