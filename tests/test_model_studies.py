"""Studies of the sentiment model and the forecast of moods, on the test tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymood import jobs
from skymood.functions.text import marked_tokens_sql, model_terms, negated_terms_sql, replace_terms
from skymood.models.sentiment import fit_sentiment, score
from skymood.models.tuning import cross_validate
from skymood.operators.corpus import hash_fraction
from skymood.plans import sentiment, weather
from skymood.session import fresh_work_path
from skymood.sources.tables import table_path


def test_negation_joins_the_next_term(spark):
    texts = {"i am not happy": ["not_happy"], "Not a good day": ["not_good", "day"], "not not the best, not": ["not_best"],
             "happy not": ["happy"], "": [""], "knot good": ["knot", "good"], "good, not @bob http://x bad": ["good", "not_bad"], None: [""]}
    table = spark.createDataFrame([(t,) for t in texts], "raw_text string").withColumn("marked", F.expr(marked_tokens_sql("raw_text")))
    rows = table.select("raw_text", F.expr(negated_terms_sql("marked")).alias("terms"), model_terms("raw_text").alias("plain")).collect()
    assert {r.raw_text: r.terms for r in rows} == texts
    assert all([t.removeprefix("not_") for t in r.terms] == r.plain for r in rows)


def test_negation_models_see_the_same_texts(spark, sf001):
    plain, joined = sorted(sentiment.compare_negation_handling(spark, sf001).collect())
    trained = sentiment.train_emoticon_sentiment(spark, sf001).first()
    assert (plain.n_train, plain.n_test, plain.accuracy) == (trained.n_train, trained.n_test, trained.accuracy)
    assert plain[1:3] == joined[1:3] and plain.n_negated == joined.n_negated > 0 and joined.n_terms > plain.n_terms
    counts = sentiment.token_counts_by_label(spark, sf001)
    assert plain.n_terms == counts.select("token").distinct().count()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_drift_counts_the_texts_of_each_day(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    days = {r.day: r for r in sentiment.model_drift_by_day(spark, folder).collect()}
    summary = {r.day: r for r in sentiment.collection_summary(spark, folder).collect() if r.n_positive + r.n_negative}
    assert days.keys() == summary.keys()
    for day, row in days.items():
        assert (row.n_texts, row.n_positive) == (summary[day].n_positive + summary[day].n_negative, summary[day].n_positive)
        assert 0 <= row.accuracy <= 1 and row.n_holdout <= row.n_texts and (row.holdout_accuracy is None) == (row.n_holdout == 0)


def test_drift_holdout_is_what_the_model_never_saw(spark, sf001, tmp_path):
    # Made up: all lines collected in one batch, so the only day holds the whole corpus.
    lines = spark.read.parquet(table_path(sf001, "emo_lines"))
    lines.withColumn("batch_time", F.lit("2026-10-05 12:00:00").cast("timestamp")).write.parquet(table_path(str(tmp_path), "emo_lines"))
    trained = sentiment.train_emoticon_sentiment(spark, str(tmp_path)).first()
    day = sentiment.model_drift_by_day(spark, str(tmp_path)).first()
    assert (day.n_holdout, day.n_texts) == (trained.n_test, trained.n_test + trained.n_train)
    assert np.isclose(day.holdout_accuracy, trained.accuracy)


def test_accuracy_without_leaks(spark, sf001):
    trained = sentiment.train_emoticon_sentiment(spark, sf001).first()
    sets = {r.test_set: r for r in sentiment.emoticon_accuracy_without_leaks(spark, sf001).collect()}
    assert sets.keys() == {"all", "unseen", "unmarked"}
    assert (sets["all"].n_texts, sets["all"].accuracy) == (trained.n_test, pytest.approx(trained.accuracy))
    corpus = sentiment.with_part(sentiment.emoticon_corpus(spark, sf001)).select("part", model_terms("raw_text").alias("terms")).collect()
    learned = {tuple(r.terms) for r in corpus if r.part == "train"}
    assert sets["unseen"].n_texts == sets["unmarked"].n_texts == sum(r.part == "test" and tuple(r.terms) not in learned for r in corpus)
    replaced = spark.createDataFrame([("so :D :)) \U0001F600ok",)], "t string").select(replace_terms("t", [":D", ":)", ":))", "\U0001F600"])).first()[0]
    assert replaced == "so      ok"


def test_forecast_predictions(spark, sf001):
    predicted = weather.predict_mood_from_forecast(spark, sf001).persist()
    assert predicted.count() == weather.pivot_weather_grid(spark, sf001).count()
    complete = F.col("temperature").isNotNull() & F.col("pressure").isNotNull() & F.col("humidity").isNotNull()
    assert predicted.where(F.col("predicted_polarity").isNotNull() != complete).count() == 0 and predicted.where(~complete).count() > 0
    assert predicted.where("predicted_polarity < 0 or predicted_polarity > 1").count() == 0
    # Weather seen in observations gets the prediction that scoring observations gives.
    scored = weather.score_weather_observations(spark, sf001).limit(50).withColumnRenamed("prediction", "scored")
    again = weather.score_weather(scored, weather.weather_model(spark, sf001)).select("scored", "predicted_polarity").collect()
    assert all(r.scored == r.predicted_polarity for r in again)
    model, output = fresh_work_path(spark, "model"), fresh_work_path(spark, "forecast")
    weather.weather_model(spark, sf001).write().save(model)
    jobs.predict_mood_from_forecast(spark, table_path(sf001, "weather_grid"), model, output)
    jobs.predict_mood_from_forecast(spark, table_path(sf001, "weather_grid"), model, output)
    assert spark.read.parquet(output).exceptAll(predicted).count() == 0 and spark.read.parquet(output).count() == predicted.count()
    predicted.unpersist()


def test_tuning_equals_models_fitted_without_each_fold(spark, sf001):
    corpus = sentiment.emoticon_corpus(spark, sf001).persist()
    got = {(r.smoothing, r.idf): r for r in cross_validate(corpus, smoothings=(0.5, 2.0), folds=2).collect()}
    parts = corpus.withColumn("fold", F.floor(hash_fraction("raw_text", seed=42) * 2))
    for idf in (False, True):
        right = 0
        for fold in (0, 1):
            model = fit_sentiment(parts.where(f"fold <> {fold}"), smoothing=2.0, idf=idf)
            right += score(parts.where(f"fold = {fold}"), model).where("prediction = label").count()
        assert got[2.0, idf].n_texts == corpus.count()
        assert got[2.0, idf].accuracy == pytest.approx(right / corpus.count(), abs=1e-3)  # ties may fall either way
    best = max(r.accuracy for r in got.values())
    assert [r.accuracy for r in got.values() if r.chosen] == [best]
    corpus.unpersist()
