"""Command line: ``python -m skymood <job> [options]``.

Examples::

    python -m skymood prepare-emoticon-corpus --input 'collected/emo/*' --output corpus/emo
    python -m skymood train-emoticon-sentiment --input corpus/emo --model models/emo
    python -m skymood build-observations --input 'collected/geo/*' --grid grid --model models/emo --output obs
    python -m skymood collect-geo-posts --input landing/feed --output collected/geo --checkpoint ck/geo
"""

from __future__ import annotations

import argparse

from skymood import jobs
from skymood.session import build_session

STREAM_JOBS = ["collect-parallel-feeds", "collect-emoticon-posts", "collect-geo-posts", "stream-dedup-posts",
               "stream-score-sentiment", "stream-join-weather", "stream-posts-per-cycle", "stream-land-post-feed", "stream-happiness-grid"]


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="skymood")
    parser.add_argument("job")
    parser.add_argument("--input", nargs="+", default=[])
    parser.add_argument("--output")
    parser.add_argument("--test")
    parser.add_argument("--grid")
    parser.add_argument("--model")
    parser.add_argument("--checkpoint")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--interval", default="5 minutes")
    parser.add_argument("--timeout", type=float)
    parser.add_argument("--mode", default="fold")
    parser.add_argument("--single-file", action="store_true")
    a = parser.parse_args(argv)
    spark = build_session(f"skymood-{a.job}")
    job = a.job
    if job in STREAM_JOBS:
        jobs.run_stream(spark, job, a.input, a.output, a.checkpoint, a.model, a.grid, a.format,
                        a.interval, a.timeout)
    elif job in ("count-emoticon-lines", "count-geo-lines"):
        jobs.report({"n_lines": jobs.count_lines(spark, a.input)})
    elif job == "prepare-labelled-corpus":
        jobs.prepare_labelled_corpus(spark, a.input[0], a.test, a.output)
    elif job == "prepare-emoticon-corpus":
        jobs.prepare_emoticon_corpus(spark, a.input, a.output)
    elif job == "train-labelled-sentiment":
        jobs.report(jobs.train_labelled_sentiment(spark, a.input[0], a.test, a.model))
    elif job == "train-emoticon-sentiment":
        jobs.report(jobs.train_emoticon_sentiment(spark, a.input[0], a.model))
    elif job == "tune-sentiment-model":
        jobs.report(jobs.tune_sentiment_model(spark, a.input[0], a.model))
    elif job == "build-observations":
        jobs.build_observations(spark, a.input, a.grid, a.model, a.output)
    elif job == "export-happiness":
        jobs.export_happiness(spark, a.input, a.model, a.output, a.single_file)
    elif job == "export-weather":
        jobs.export_weather(spark, a.input, a.grid, a.output, a.single_file)
    elif job == "geo-line-rejects":
        jobs.geo_line_rejects(spark, a.input, a.output)
    elif job == "weather-file-manifest":
        jobs.weather_file_manifest(spark, a.input, a.output)
    elif job == "train-weather-model":
        jobs.report(jobs.train_weather_model(spark, a.input[0], a.model))
    elif job == "predict-mood-from-forecast":
        jobs.predict_mood_from_forecast(spark, a.input[0], a.model, a.output)
    elif job == "happiness-map":
        jobs.happiness_map(spark, a.input[0], a.output, a.mode)
    elif job == "land-post-feed":
        jobs.land_post_feed(spark, a.input[0], a.output, a.format)
    elif job == "apply-deletion-notices":
        jobs.apply_deletion_notices(spark, *a.input, a.output)
    else:
        parser.error(f"unknown job {job}")
    spark.stop()


if __name__ == "__main__":
    main()
