"""Naive Bayes sentiment model over cleaned post text.

The pipeline is made only of JVM stages, so a saved model reloads anywhere and
scores batch tables and streams alike:

1. ``SQLTransformer``: the cleaning chain (lower-case, links -> URL, mentions
   -> USERNAME, stretched letters -> two, keep a-z/0-9/space, squeeze, trim)
   and the split into tokens; null text reads as ''.
2. ``StopWordsRemover``: Spark's English list ('not' included).
3. ``HashingTF``: raw term counts in 2^18 buckets (no vocabulary is collected).
4. ``NaiveBayes``: multinomial, smoothing 0.5.
5. ``SQLTransformer``: drops the working columns.

Polarity is the probability of the positive class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions.text import marked_tokens_sql, negated_terms_sql, tokens_sql
from skymood.sources.sinks import path_exists

NUM_FEATURES = 1 << 18
WORK_COLUMNS = ("_tokens", "_terms", "features", "rawPrediction")


def sentiment_pipeline(text_col: str = "raw_text", label_col: str = "label",
                       smoothing: float = 0.5, num_features: int = NUM_FEATURES,
                       stop_words: list[str] | None = None, negation: bool = False,
                       idf: bool = False) -> Pipeline:
    """The unfitted sentiment pipeline (cleaning, stop words, hashed counts, naive Bayes, column
    drop). With ``negation``, 'not' isn't dropped but joined to the term it negates;
    with ``idf``, counts are weighted by the terms' rarity."""
    if negation:
        terms = [SQLTransformer(statement=f"SELECT *, {marked_tokens_sql(text_col, stop_words)} AS _tokens FROM __THIS__"),
                 SQLTransformer(statement=f"SELECT *, {negated_terms_sql('_tokens')} AS _terms FROM __THIS__")]
    else:
        remover = StopWordsRemover(inputCol="_tokens", outputCol="_terms")
        if stop_words is not None:
            remover.setStopWords(stop_words)
        terms = [SQLTransformer(statement=f"SELECT *, {tokens_sql(text_col)} AS _tokens FROM __THIS__"), remover]
    counts = [HashingTF(inputCol="_terms", outputCol="_counts" if idf else "features", numFeatures=num_features)]
    if idf:
        counts.append(IDF(inputCol="_counts", outputCol="features"))
    nb = NaiveBayes(featuresCol="features", labelCol=label_col, smoothing=smoothing,
                    modelType="multinomial")
    return Pipeline(stages=[*terms, *counts, nb, drop_columns(WORK_COLUMNS + (("_counts",) if idf else ()))])


def drop_columns(columns) -> SQLTransformer:
    """Saveable stage removing working columns; an empty list keeps all."""
    if not columns:
        return SQLTransformer(statement="SELECT * FROM __THIS__")
    names = ", ".join(f"`{c}`" for c in columns)
    return SQLTransformer(statement=f"SELECT * EXCEPT ({names}) FROM __THIS__")


def fit_sentiment(train: DataFrame, **kwargs) -> PipelineModel:
    """Fit the sentiment pipeline on ``raw_text`` and ``label``."""
    return sentiment_pipeline(**kwargs).fit(train.select("raw_text", "label"))


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``polarity`` (positive-class probability) and ``prediction``.

    Columns the model adds internally are dropped; ``probability`` is kept
    out of the result so outputs stay flat.
    """
    scored = model.transform(df)
    return (scored.withColumn("polarity", vector_to_array("probability")[1])
            .drop("probability"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, replacing earlier output."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a pipeline was saved at ``path``; a failed look-up is an error, not a no."""
    return path_exists(spark, f"{path}/metadata/_SUCCESS")


def predicted_label(polarity: str = "polarity") -> F.Column:
    """1.0 where polarity exceeds 0.5, else 0.0."""
    return F.when(F.col(polarity) > 0.5, 1.0).otherwise(0.0)
