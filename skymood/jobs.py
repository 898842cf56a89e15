"""Production jobs: read inputs from paths, write outputs to paths.

Each job is a function of a session and paths, so a scheduler can run it with
``python -m skymood <job> ...``. Collected data arrives as folders of text
files (one line per post), the feed as landed Parquet or JSON files and the
weather grid as a Parquet table.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymood import landing
from skymood.functions.time import cycle_key
from skymood.models.sentiment import fit_sentiment, save_model, score
from skymood.models.tuning import cross_validate
from skymood.operators import corpus as corpus_ops
from skymood.operators import posts as post_ops
from skymood.operators.maps import fold_map, mean_map, with_map_cell
from skymood.operators.metrics import binary_metrics
from skymood.operators.weather_join import forecast_files
from skymood.operators.weather_join import join_weather
from skymood.plans.weather import FEATURES, score_weather, weather_pipeline
from skymood.sources import lines as line_parsers
from skymood.sources.sinks import write_csv, write_parquet
from skymood.sources.tables import POST_FEED_SCHEMA
from skymood.sources.weather import pivot_weather_grid
from skymood.streaming import collectors, jobs as stream_jobs
from skymood.streaming.source import read_feed_streams, run


def _text(spark: SparkSession, paths: list[str]) -> DataFrame:
    return line_parsers.read_lines(spark, paths)


def count_lines(spark: SparkSession, inputs: list[str]) -> int:
    """Every collected line, repeats and empty lines included."""
    return _text(spark, inputs).count()


def prepare_labelled_corpus(spark: SparkSession, training: str, test: str, output: str) -> None:
    """Parse the two labelled CSV files into ``<output>/training`` and ``<output>/test``."""
    for name, path in (("training", training), ("test", test)):
        lines = spark.read.text(path).select(F.lit(name).alias("source"), F.col("value").alias("line"))
        parsed = line_parsers.normalize_labels(line_parsers.parse_labelled_csv(lines, keep=("source",)))
        write_parquet(parsed.select("raw_text", "label"), f"{output}/{name}")
        write_parquet(line_parsers.corpus_line_rejects(lines, keep=("source", "line")),
                      f"{output}/{name}_rejects")


def prepare_emoticon_corpus(spark: SparkSession, inputs: list[str], output: str) -> None:
    """Write the emoticon corpus (distinct stripped texts with labels) as Parquet."""
    write_parquet(corpus_ops.prepare_emoticon_corpus(_text(spark, inputs)), output)


def _train(spark: SparkSession, train: DataFrame, test: DataFrame, model_path: str) -> dict:
    train = train.persist()
    try:
        model = fit_sentiment(train)
        save_model(model, model_path)
        metrics = binary_metrics(score(test, model)).first().asDict()
        metrics["n_train"] = train.count()
    finally:
        train.unpersist()
    return metrics


def train_labelled_sentiment(spark: SparkSession, training: str, test: str, model_path: str) -> dict:
    """Fit on the parsed training corpus, save the model and return metrics on the test corpus."""
    return _train(spark, spark.read.parquet(training), spark.read.parquet(test), model_path)


def train_emoticon_sentiment(spark: SparkSession, corpus: str, model_path: str, seed: int = 42) -> dict:
    """Fit on a seeded 90/10 split of the emoticon corpus, save the model and return holdout
    metrics."""
    split = corpus_ops.assign_split(spark.read.parquet(corpus), ["raw_text"], (0.9, 0.1), seed)
    return _train(spark, split.where("part = 'train'").drop("part"),
                  split.where("part = 'test'").drop("part"), model_path)


def tune_sentiment_model(spark: SparkSession, corpus: str, model_path: str) -> list[dict]:
    """Cross-validate the sentiment model's settings, train the best one on the whole corpus and save it."""
    texts = spark.read.parquet(corpus)
    results = [row.asDict() for row in cross_validate(texts).collect()]
    best = next(row for row in results if row["chosen"])
    save_model(fit_sentiment(texts, smoothing=best["smoothing"], idf=best["idf"]), model_path)
    return results


def build_observations(spark: SparkSession, inputs: list[str], grid: str, model_path: str,
                       output: str) -> None:
    """Write one observation per parsed located post: place, time, polarity and weather."""
    posts = line_parsers.parse_geo_lines(_text(spark, inputs))
    scored = score(posts, PipelineModel.load(model_path))
    joined = join_weather(scored, spark.read.parquet(grid))
    write_parquet(joined.select("lat", "lon", "created_ms", "polarity", *FEATURES), output)


def export_happiness(spark: SparkSession, inputs: list[str], model_path: str, output: str,
                     single_file: bool = False) -> None:
    """Write the headerless happiness export ``lat,lon,cycle,polarity``."""
    scored = score(line_parsers.parse_geo_lines(_text(spark, inputs)), PipelineModel.load(model_path))
    write_csv(scored.select("lat", "lon", cycle_key("created_ms").alias("cycle"), "polarity"), output, single_file)


def export_weather(spark: SparkSession, inputs: list[str], grid: str, output: str,
                   single_file: bool = False) -> None:
    """Write the headerless weather export ``lat,lon,created_ms,temperature,pressure,humidity``."""
    joined = join_weather(line_parsers.parse_geo_lines(_text(spark, inputs)), spark.read.parquet(grid))
    write_csv(joined.select("lat", "lon", "created_ms", *FEATURES), output, single_file)


def geo_line_rejects(spark: SparkSession, inputs: list[str], output: str) -> None:
    """Write the quarantine table of unparseable located lines."""
    write_parquet(line_parsers.geo_line_rejects(_text(spark, inputs)), output)


def train_weather_model(spark: SparkSession, observations: str, model_path: str, seed: int = 42) -> dict:
    """Fit scaler and network on 90% of the observations, save them and return holdout errors."""
    obs = spark.read.parquet(observations).select("polarity", *FEATURES).dropna()
    parts = corpus_ops.assign_split(obs, obs.columns, (0.9, 0.1), seed)
    train, test = (parts.where(F.col("part") == part).drop("part") for part in ("train", "test"))
    model = weather_pipeline(seed=seed).fit(train)
    model.write().overwrite().save(model_path)
    mean = train.agg(F.avg("polarity")).first()[0]
    scored = model.transform(test)
    return scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.sqrt(F.avg(F.pow(F.col("polarity") - F.col("prediction"), 2))).alias("rmse"),
                      F.sqrt(F.avg(F.pow(F.col("polarity") - F.lit(mean), 2))).alias("baseline_rmse")
                      ).first().asDict()


def predict_mood_from_forecast(spark: SparkSession, grid: str, model_path: str, output: str) -> None:
    """Write the expected polarity for every forecast cycle and grid point, replacing earlier output."""
    predicted = score_weather(pivot_weather_grid(spark.read.parquet(grid)), PipelineModel.load(model_path))
    write_parquet(predicted.select("cycle", "lat", "lon", *FEATURES, "predicted_polarity"), output)


def _numbered(lines: DataFrame) -> DataFrame:
    """Add ``row_no``: the line's number over all files in order of their names.

    Spark may read files in another order. Lines of one split of a file are
    consecutive, so each split needs only the number of lines before it.
    """
    placed = lines.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                          F.monotonically_increasing_id().alias("_id"))
    splits = placed.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))  # a row for each split
    return (placed.join(splits, ["_file", "_start"]).withColumn("row_no", F.col("_before") + F.col("_id") - F.col("_first"))
            .drop("_file", "_start", "_id", "_first", "_n", "_before"))


def happiness_map(spark: SparkSession, export: str, output: str, mode: str = "fold") -> None:
    """Map from a headerless happiness export ``lat,lon,cycle,polarity``.

    The fold follows the export's lines by file name and position in the file.
    """
    points = _numbered(spark.read.schema("lat double, lon double, cycle bigint, polarity double").csv(export))
    cells = with_map_cell(points.dropna(subset=["lat", "lon", "cycle", "polarity"])).where("in_map")
    result = fold_map(cells, "row_no") if mode == "fold" else mean_map(cells)
    write_parquet(result, output)


def land_post_feed(spark: SparkSession, feed: str, output: str, fmt: str = "parquet") -> None:
    """Upsert the feed into the posts table by post_id and quarantine rejected rows.

    Only the buckets that the feed's posts are in are written anew;
    ``skymood.landing.read_landed`` reads the result.
    """
    landing.land(spark, spark.read.schema(POST_FEED_SCHEMA).format(fmt).load(feed), output)


def apply_deletion_notices(spark: SparkSession, deletions: str, removals: str, output: str) -> None:
    """Remove deleted posts and withdrawn locations from the landed posts, for good.

    The inputs are tables of ``post_id`` and of ``user_id, up_to_post_id``.
    """
    landing.apply_notices(spark, spark.read.parquet(deletions), spark.read.parquet(removals), output)


def weather_file_manifest(spark: SparkSession, inputs: list[str], output: str) -> None:
    """Write the forecast cycles that located lines need, each with its file's address."""
    write_parquet(forecast_files(line_parsers.parse_geo_lines(_text(spark, inputs))), output)


def run_stream(spark: SparkSession, job: str, feeds: list[str], output: str, checkpoint: str,
               model_path: str | None = None, grid: str | None = None, fmt: str = "parquet",
               interval: str = "5 minutes", timeout_s: float | None = None) -> None:
    """Start one of the stream jobs on the union of the landing folders ``feeds``."""
    streams = read_feed_streams(spark, feeds, fmt)
    stream = post_ops.union_feeds(*streams)
    trigger = {"interval": interval}
    if job == "collect-parallel-feeds":
        query = collectors.collect_parallel_feeds(streams, output, checkpoint, **trigger)
    elif job == "collect-emoticon-posts":
        query = collectors.collect_emoticon_posts(stream, output, checkpoint, **trigger)
    elif job == "collect-geo-posts":
        query = collectors.collect_geo_posts(stream, output, checkpoint, **trigger)
    elif job == "stream-dedup-posts":
        query = stream_jobs.stream_dedup_posts(stream, output, checkpoint, **trigger)
    elif job == "stream-score-sentiment":
        query = stream_jobs.stream_score_sentiment(stream, PipelineModel.load(model_path), output,
                                                   checkpoint, **trigger)
    elif job == "stream-join-weather":
        query = stream_jobs.stream_join_weather(stream, lambda: spark.read.parquet(grid), output, checkpoint, **trigger)
    elif job == "stream-posts-per-cycle":
        query = stream_jobs.stream_posts_per_cycle(stream, output, checkpoint, **trigger)
    elif job == "stream-land-post-feed":
        query = stream_jobs.stream_land_post_feed(stream, output, checkpoint, **trigger)
    elif job == "stream-happiness-grid":
        query = stream_jobs.stream_happiness_grid(stream, PipelineModel.load(model_path), output,
                                                  checkpoint, **trigger)
    else:
        raise ValueError(f"unknown stream job {job}")
    run(query, timeout_s)


def report(result) -> None:
    """Print a job's result as one JSON line."""
    print(json.dumps(result, default=str))
