"""Cross-validation of the sentiment model from one table of term statistics.

Every setting and fold would need a model of its own. Multinomial naive Bayes
only needs each term's occurrences by label, though, so these are counted once
by fold; taking a fold's own counts off the totals gives what the model trained
without it would know, for all settings at a time.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.functions.text import model_terms
from skymood.models.sentiment import NUM_FEATURES
from skymood.operators.corpus import hash_fraction

SMOOTHINGS = (0.1, 0.5, 1.0, 2.0)
FOLDS = 5


def _features(corpus: DataFrame) -> DataFrame:
    """Hashed term counts of each text as ``terms``: an array of (term, count)."""
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES).transform(corpus)
    parts = F.from_json(F.to_json(F.struct("features")), "features struct<indices array<int>, values array<double>>")["features"]
    return hashed.withColumn("terms", F.arrays_zip(parts["indices"].alias("term"), parts["values"].alias("count"))).drop("features")


def cross_validate(corpus: DataFrame, smoothings=SMOOTHINGS, folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """Accuracy of the sentiment model for every smoothing, with plain term counts and with counts weighted by rarity.

    ``corpus`` has distinct texts ``raw_text`` with ``label`` 0 or 1. A seeded hash
    puts each into one of ``folds`` parts, and a model that learned from the
    other parts predicts it. Returns ``smoothing``, ``idf``, ``n_texts``, ``accuracy``
    and ``chosen``: the most accurate setting, then the one without ``idf`` and with the smallest smoothing.
    """
    settings = [(float(a), idf) for idf in (False, True) for a in sorted(smoothings)]
    texts = _features(corpus.select("label", F.xxhash64("raw_text").alias("text"), F.floor(hash_fraction("raw_text", seed=seed) * folds).alias("fold"),
                                    model_terms("raw_text").alias("terms"))).persist()
    try:
        by_label = lambda value, what: F.sum(F.when(F.col("label") == value, what).otherwise(0.0))
        sizes = texts.groupBy("fold").agg(by_label(0, F.lit(1.0)).alias("n0"), by_label(1, F.lit(1.0)).alias("n1")).collect()  # a row for each fold
        others = [(row.fold, sum(o.n0 for o in sizes) - row.n0, sum(o.n1 for o in sizes) - row.n1) for row in sizes]
        spark = corpus.sparkSession
        learned = F.broadcast(spark.createDataFrame(others, "fold bigint, m0 double, m1 double"))
        entries = texts.select("text", "label", "fold", F.inline("terms"))
        own = entries.groupBy("fold", "term").agg(by_label(0, F.col("count")).alias("c0"), by_label(1, F.col("count")).alias("c1"), F.count(F.lit(1)).alias("d"))
        total = own.groupBy("term").agg(*[F.sum(c).alias(f"all_{c}") for c in ("c0", "c1", "d")])
        every = total.select("*", F.explode(F.array(*[F.lit(row.fold) for row in sizes]).cast("array<bigint>")).alias("fold"))
        rest = every.join(own, ["fold", "term"], "left").join(learned, "fold").select(
            "fold", "term", *[(F.col(f"all_{c}") - F.coalesce(c, F.lit(0))).alias(c) for c in ("c0", "c1")],
            F.log((F.col("m0") + F.col("m1") + 1) / (F.col("all_d") - F.coalesce("d", F.lit(0)) + 1)).alias("rarity"))
        sums = rest.groupBy("fold").agg(*[F.sum(F.col(c) * w).alias(f"{c}_{k}") for c in ("c0", "c1") for k, w in enumerate((F.lit(1.0), F.col("rarity")))])
        weights = rest.join(F.broadcast(sums), "fold").select("fold", "term", F.array(*[_weight(a, idf) for a, idf in settings]).alias("weights"))
        added = [F.sum(F.col("count") * F.get("weights", i)).alias(f"w{i}") for i in range(len(settings))]
        odds = entries.join(weights, ["fold", "term"]).groupBy("text", "label", "fold").agg(*added)
        scored = texts.select("text", "label", "fold").join(odds, ["text", "label", "fold"], "left").join(learned, "fold")
        right = []
        for i, (a, _) in enumerate(settings):
            prior = F.log((F.col("m1") + a) / (F.col("m0") + a))
            right.append(F.avg(((F.coalesce(f"w{i}", F.lit(0.0)) + prior > 0) == (F.col("label") == 1)).cast("double")))
        result = scored.agg(F.count(F.lit(1)), *right).first()
    finally:
        texts.unpersist()
    rows = [(a, idf, result[0], result[i + 1]) for i, (a, idf) in enumerate(settings)]
    best = min(rows, key=lambda row: (-(row[3] or 0), row[1], row[0]))
    return spark.createDataFrame([(*row, row is best) for row in rows], "smoothing double, idf boolean, n_texts bigint, accuracy double, chosen boolean")


def _weight(smoothing: float, idf: bool) -> F.Column:
    """What one occurrence of a term adds to the log odds of label 1."""
    rarity = F.col("rarity") if idf else F.lit(1.0)
    chance = lambda c: F.log(F.col(c) * rarity + smoothing) - F.log(F.col(f"{c}_{int(idf)}") + NUM_FEATURES * smoothing)
    return rarity * (chance("c1") - chance("c0"))
