"""Sentiment and network models against their formulas, and persistence."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from skymood.models import network as nn
from skymood.models.sentiment import fit_sentiment, save_model, score
from skymood.operators.corpus import naive_bayes_table, token_counts_by_label
from skymood.operators.metrics import binary_metrics, binary_metrics_with_scores, score_areas
from skymood.plans.weather import LAYERS, fixed_network_weights
from skymood.session import fresh_work_path

# Made-up training texts for the test.
TRAIN = [("good good sun", 1.0), ("good day", 1.0), ("bad rain day", 0.0)]


def test_naive_bayes_priors_and_polarity(spark):
    model = fit_sentiment(spark.createDataFrame(TRAIN, "raw_text string, label double"))
    nb = model.stages[3]
    priors = np.exp(nb.pi.toArray())
    assert priors[0] == pytest.approx(0.375) and priors[1] == pytest.approx(0.625)
    texts = spark.createDataFrame([("good",), ("bad day",), ("",), ("unseen",), (None,)], "raw_text string")
    got = [r.polarity for r in score(texts, model).collect()]
    # An empty or null text is one empty token, an unseen term, not "no tokens".
    assert got == pytest.approx([0.921052, 0.357136, 0.624996, 0.624996, 0.624996], abs=1e-6)


def test_saved_sentiment_model_scores_identically(spark):
    model = fit_sentiment(spark.createDataFrame(TRAIN, "raw_text string, label double"))
    path = fresh_work_path(spark, "test-model")
    save_model(model, path)
    texts = spark.createDataFrame([("good day :)",), ("RAIN!!! bad",)], "raw_text string")
    a = [r.polarity for r in score(texts, model).collect()]
    b = [r.polarity for r in score(texts, PipelineModel.load(path)).collect()]
    assert a == b


def test_binary_metrics_closed_forms(spark):
    rows = [(1.0, 1.0)] * 5 + [(0.0, 1.0)] + [(1.0, 0.0)] * 3 + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(rows, "label double, prediction double")
    m = binary_metrics(df).first()
    assert m.n_test == 13
    assert m.accuracy == pytest.approx(9 / 13)
    assert m.area_under_roc == pytest.approx(0.7125)
    assert m.area_under_pr == pytest.approx(0.792468, abs=1e-6)


def test_closed_forms_equal_the_evaluator_on_hard_predictions(spark):
    rows = [(1.0, 1.0)] * 5 + [(0.0, 1.0)] + [(1.0, 0.0)] * 3 + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(rows, "label double, prediction double")
    roc, pr = score_areas(df, "prediction")
    m = binary_metrics(df).first()
    assert roc == pytest.approx(m.area_under_roc) and pr == pytest.approx(m.area_under_pr)
    scored = spark.createDataFrame([(1.0, 0.9), (0.0, 0.2), (1.0, 0.4), (0.0, 0.6)], "label double, s double")
    assert score_areas(scored, "s")[0] == pytest.approx(0.75)
    assert binary_metrics_with_scores(scored.withColumn("prediction", (F.col("s") > 0.5).cast("double")),
                                      "s").first().area_under_roc == pytest.approx(0.75)


def test_binary_metrics_single_class(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "label double, prediction double")
    m = binary_metrics(df).first()
    assert 0 <= m.area_under_roc <= 1 and 0 <= m.area_under_pr <= 1


def test_exact_naive_bayes_table(spark):
    corpus = spark.createDataFrame(TRAIN + [("", 0.0)], "raw_text string, label double")
    counts = {(r.label, r.token): (r.n_occurrences, r.n_texts) for r in token_counts_by_label(corpus).collect()}
    assert counts[(1.0, "good")] == (3, 2) and counts[(0.0, "")] == (1, 1)
    table = {(r.label, r.token): r for r in naive_bayes_table(corpus).collect()}
    vocab = {t for _, t in counts}
    assert len(table) == 2 * len(vocab)
    t_c = {c: sum(o for (l, _), (o, _) in counts.items() if l == c) for c in (0.0, 1.0)}
    for (label, token), row in table.items():
        n_c = sum(1 for _, l in TRAIN + [("", 0.0)] if l == label)
        assert row.log_prior == pytest.approx(math.log((n_c + 0.5) / (4 + 1.0)))
        count = counts.get((label, token), (0, 0))[0]
        assert row.log_likelihood == pytest.approx(math.log((count + 0.5) / (t_c[label] + 0.5 * len(vocab))))


def test_naive_bayes_table_of_odd_labels_and_texts(spark):
    rows = TRAIN + [("good", None), ("third", 2.0), (None, 0.0), ("the", 1.0), ("good day", 1.0)]
    table = {(r.label, r.token): r for r in naive_bayes_table(spark.createDataFrame(rows, "raw_text string, label double")).collect()}
    tokens = {"good", "sun", "day", "bad", "rain", "third", ""}
    assert table.keys() == {(label, token) for label in (0.0, 1.0) for token in tokens}
    assert table[0.0, "sun"].log_prior == pytest.approx(math.log(2.5 / 9))
    assert table[1.0, "good"].log_likelihood == pytest.approx(math.log(4.5 / (7 + 3.5)))
    assert table[0.0, "third"].log_likelihood == pytest.approx(math.log(0.5 / (4 + 3.5)))
    assert naive_bayes_table(spark.createDataFrame([], "raw_text string, label double")).count() == 0


def test_naive_bayes_table_splits_texts_once(spark):
    corpus = spark.createDataFrame(TRAIN, "raw_text string, label double")
    table = naive_bayes_table(corpus)
    table.collect()
    ran = table._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("Generate explode") == 1


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    layers = [3, 4, 2]
    w = rng.normal(size=nn.weight_count(layers))
    x, y = rng.uniform(size=(7, 3)), rng.uniform(size=(7, 2))
    _, grad = nn.loss_and_gradient(x, y, w, layers)
    eps = 1e-6
    for i in range(len(w)):
        d = np.zeros_like(w)
        d[i] = eps
        up, _ = nn.loss_and_gradient(x, y, w + d, layers)
        down, _ = nn.loss_and_gradient(x, y, w - d, layers)
        assert grad[i] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-7)


def test_native_forward_pass_matches_numpy(spark):
    weights = fixed_network_weights()
    assert len(weights) == 271
    rows = [(0.1, 0.2, 0.3), (1.0, -2.0, 0.5), (0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = [r.prediction for r in nn.predict(df, [F.col("a"), F.col("b"), F.col("c")], weights, LAYERS).collect()]
    acts = np.array(rows)
    for w, b in nn.unpack(np.array(weights), LAYERS):
        acts = 1 / (1 + np.exp(-(acts @ w.T + b)))
    assert got == pytest.approx(acts[:, 0].tolist(), abs=1e-12)


def test_gradient_pass_needs_few_tasks(spark, monkeypatch):
    """Many partitions return a bounded number of gradients, which add up to that of all rows."""
    monkeypatch.setattr(nn, "GRADIENT_TASKS", 2)
    rng, layers = np.random.default_rng(3), [2, 3, 1]
    rows, weights = rng.uniform(size=(40, 3)), nn.initial_weights(layers, 5)
    data = spark.createDataFrame(rows.tolist(), "a double, b double, y double").repartition(7)
    n, loss, gradient = nn.gradient_pass(data, weights, layers, ["a", "b"], ["y"])
    want_loss, want = nn.loss_and_gradient(rows[:, :2], rows[:, 2:], weights, layers)
    assert n == 40 and loss == pytest.approx(want_loss) and np.allclose(gradient, want)


def test_network_learns_and_reloads(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(400, 3))
    y = 1 / (1 + np.exp(-(2 * x[:, 0] - x[:, 1])))
    df = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["input", "polarity"])
    model = nn.WeatherNetwork(layers=[3, 5, 1], maxIter=200, tol=1e-4, seed=1).fit(df)
    scored = model.transform(df)
    rmse = scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("polarity"), 2)))).first()[0]
    assert rmse < float(np.std(y)) / 2
    path = fresh_work_path(spark, "test-network")
    model.write().overwrite().save(path)
    again = nn.WeatherNetworkModel.load(path).transform(df)
    assert [r.prediction for r in scored.collect()] == [r.prediction for r in again.collect()]
    assert os.path.basename(path)


def test_pearson_is_null_when_undefined(spark):
    from skymood.operators.metrics import pearson
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    row = df.agg(pearson("x", "y").alias("r"), pearson("x", "x").alias("s")).first()
    assert row.r is None and row.s == pytest.approx(1.0)
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double").agg(pearson("x", "y").alias("r")).first()
    assert one.r is None


def test_term_runs(spark):
    from skymood.operators.corpus import term_runs
    df = spark.createDataFrame([(["b", "a", "b", "", "b"],), ([],), ([""],), (["x"] * 3 + ["y"],)],
                               "t array<string>")
    got = [sorted((x.token, x.occ) for x in r.runs) for r in df.select(term_runs(F.col("t")).alias("runs")).collect()]
    assert got == [[("", 1), ("a", 1), ("b", 3)], [], [("", 1)], [("x", 3), ("y", 1)]]
