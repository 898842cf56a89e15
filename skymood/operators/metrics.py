"""Model quality metrics, each a single aggregate over the scored rows."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _guarded(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def binary_metrics(scored: DataFrame, label_col: str = "label",
                   prediction_col: str = "prediction") -> DataFrame:
    """``n_test, accuracy, area_under_roc, area_under_pr`` from 0/1 predictions.

    With recall r, precision p, specificity s and positive share b, the areas
    under the ROC and precision-recall curves of a hard classifier are
    ``(r + s) / 2`` and ``r*p + (1 - r)*(p + b)/2``. All confusion counts come
    from one aggregate; undefined ratios (a class absent) fall back to 0.
    """
    y, p = F.col(label_col), F.col(prediction_col)
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when(y == p, 1)).alias("hits"))
    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn", "n"))
    r = F.coalesce(_guarded(tp, tp + fn), F.lit(0.0))
    prec = F.coalesce(_guarded(tp, tp + fp), F.lit(0.0))
    s = F.coalesce(_guarded(tn, tn + fp), F.lit(0.0))
    b = F.coalesce(_guarded(tp + fn, n), F.lit(0.0))
    return counts.select(
        F.col("n").alias("n_test"),
        _guarded(F.col("hits").cast("double"), n).alias("accuracy"),
        ((r + s) / 2).alias("area_under_roc"),
        (r * prec + (1 - r) * (prec + b) / 2).alias("area_under_pr"))


def score_areas(scored: DataFrame, score_col: str, label_col: str = "label") -> tuple[float, float]:
    """(ROC area, PR area) of a real-valued score (a double or a vector whose
    last entry is the positive score), from Spark's binary evaluator."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col)
    roc = evaluator.evaluate(scored, {evaluator.metricName: "areaUnderROC"})
    pr = evaluator.evaluate(scored, {evaluator.metricName: "areaUnderPR"})
    return roc, pr


def binary_metrics_with_scores(scored: DataFrame, score_col: str, label_col: str = "label",
                               prediction_col: str = "prediction") -> DataFrame:
    """As ``binary_metrics`` but with the areas of a real-valued score."""
    roc, pr = score_areas(scored, score_col, label_col)
    hard = binary_metrics(scored, label_col, prediction_col)
    return hard.select("n_test", "accuracy", F.lit(roc).alias("area_under_roc"),
                       F.lit(pr).alias("area_under_pr"))


def rmse(df: DataFrame, label_col: str, prediction_col: str) -> Column:
    """Aggregate expression: root mean squared error."""
    return F.sqrt(F.avg(F.pow(F.col(label_col) - F.col(prediction_col), 2)))


def pearson(x: str, y: str) -> Column:
    """Aggregate expression: Pearson correlation of two columns; null with
    fewer than two rows or when either variance is zero, where ``corr``
    would divide by zero."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
