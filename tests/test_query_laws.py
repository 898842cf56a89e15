"""Laws of the queries whose exact output depends on a fitted model or an
estimate, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from skymood.plans import feed, located, sentiment, weather


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_train_emoticon_sentiment_laws(spark, sf001):
    m = one(sentiment.train_emoticon_sentiment(spark, sf001))
    n = sentiment.emoticon_corpus(spark, sf001).count()
    assert m.n_train + m.n_test == n
    assert 0.09 * n <= m.n_test <= 0.11 * n or n < 10000
    for v in (m.accuracy, m.area_under_roc, m.area_under_pr):
        assert 0 <= v <= 1
    assert m.accuracy > 0.6


def test_train_labelled_sentiment_beats_majority(spark, sf001):
    m = one(sentiment.train_labelled_sentiment(spark, sf001))
    corpus = sentiment.labelled_corpus(spark, sf001)
    test = corpus.where("source = 'test'")
    assert m.n_train == corpus.where("source = 'training'").count() and m.n_test == test.count()
    share = test.agg(F.avg("label")).first()[0]
    assert m.accuracy > max(share, 1 - share)


def test_evaluate_on_labelled_in_range(spark, sf001):
    m = one(sentiment.evaluate_emoticon_model_on_labelled(spark, sf001))
    assert m.n_test == sentiment.labelled_corpus(spark, sf001).where("source = 'test'").count()
    assert all(0 <= v <= 1 for v in (m.accuracy, m.area_under_roc, m.area_under_pr))


def test_scores_are_consistent(spark, sf001):
    scored = sentiment.score_feed_sentiment(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/post_feed.parquet").count()
    bad = scored.where((F.col("polarity") < 0) | (F.col("polarity") > 1)
                       | ((F.col("polarity") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0
    texts = (spark.read.parquet(f"{sf001}/post_feed.parquet").select("post_id", "feed", "received_at", "raw_text")
             .join(scored, ["post_id", "feed", "received_at"]))
    assert texts.groupBy("raw_text").agg(F.countDistinct("polarity").alias("k")).where("k > 1").count() == 0


def test_observation_jobs_keep_rows(spark, sf001):
    n = located.parse_geo_lines(spark, sf001).count()
    obs = located.build_observations(spark, sf001)
    assert obs.count() == n == located.export_happiness(spark, sf001).count()
    assert obs.where("polarity < 0 or polarity > 1").count() == 0
    maps = located.happiness_map_from_posts(spark, sf001)
    assert maps.where("level < 0 or level > 1").count() == 0
    assert maps.agg(F.sum("n_points")).first()[0] == located.posts_per_cycle_cell(spark, sf001).agg(
        F.sum("n_posts")).first()[0]


def test_weather_model_beats_the_mean(spark, sf001):
    m = one(weather.train_weather_model(spark, sf001))
    n = weather.observations(spark, sf001).count()
    assert m.n_train + m.n_test == n
    assert m.rmse < m.baseline_rmse
    scored = weather.score_weather_observations(spark, sf001)
    assert scored.count() == n
    assert scored.where("prediction <= 0 or prediction >= 1").count() == 0


def test_fit_weather_network_exposes_all_weights(spark, sf001):
    rows = weather.fit_weather_network(spark, sf001, max_iter=30).collect()
    assert len(rows) == 271


def test_approx_distinct_within_bounds(spark, sf001):
    approx = {r.day: (r.n_lines, r.approx_distinct) for r in sentiment.approx_distinct_texts(spark, sf001).collect()}
    exact = {r.day: (r.n_lines, r.n_distinct) for r in sentiment.collection_summary(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for day, (n, d) in exact.items():
        assert approx[day][0] == n
        est = approx[day][1]
        assert abs(est - d) <= (5 if d < 100 else 0.05 * d)


def test_sample_and_split_bounds(spark, sf001):
    feed_rows = spark.read.parquet(f"{sf001}/post_feed.parquet")
    n = feed_rows.select("post_id").distinct().count()
    kept = feed.sample_posts(spark, sf001).select("post_id").distinct().count()
    assert abs(kept - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    parts = sentiment.split_labelled_corpus(spark, sf001)
    total = parts.count()
    n_test = parts.where("part = 'test'").count()
    assert abs(n_test - 0.1 * total) <= 4 * (0.09 * total) ** 0.5 + 1
    assert parts.select("line_no").distinct().count() == total


def test_hourly_sentiment_counts_a_replayed_post_once(spark, sf001, tmp_path):
    feed_rows = spark.read.parquet(f"{sf001}/post_feed.parquet")
    # Made up: every delivery of the first feed arrives again from a fifth feed.
    replayed = feed_rows.where("feed = 1").withColumn("feed", F.lit(5))
    feed_rows.unionByName(replayed).write.parquet(f"{tmp_path}/post_feed.parquet")
    spark.read.parquet(f"{sf001}/emo_lines.parquet").write.parquet(f"{tmp_path}/emo_lines.parquet")
    hours = sentiment.hourly_sentiment_by_lang(spark, str(tmp_path))
    assert hours.where("mean_polarity < 0 or mean_polarity > 1").count() == 0
    assert hours.agg(F.sum("n_posts")).first()[0] == feed_rows.select("post_id").distinct().count()


def test_weather_sentiment_by_cell_counts(spark, sf001):
    cells = located.weather_sentiment_by_cell(spark, sf001)
    assert cells.agg(F.sum("n_posts")).first()[0] == located.posts_per_cycle_cell(spark, sf001).agg(
        F.sum("n_posts")).first()[0]
    assert cells.where("mean_polarity < 0 or mean_polarity > 1").count() == 0
