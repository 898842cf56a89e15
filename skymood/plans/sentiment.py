"""Sentiment corpora, model training, evaluation and scoring.

Every function takes a session and the folder holding the input tables and
returns a lazy DataFrame, except where a model has to be fitted first.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymood.functions.text import (
    NEGATED_PREFIX, marked_tokens_sql, model_terms, negated_terms_sql, replace_terms, strip_retweet)
from skymood.functions.time import utc_date
from skymood.models.sentiment import fit_sentiment, score
from skymood.models.tuning import cross_validate
from skymood.operators.corpus import (
    approx_distinct_texts as _approx_distinct,
    assign_split,
    collection_summary as _collection_summary,
    naive_bayes_table,
    prepare_emoticon_corpus as _prepare_emoticon,
    prepare_labelled_corpus as _prepare_labelled,
    repeated_texts as _repeated_texts,
    token_counts_by_label as _token_counts,
)
from skymood.operators.metrics import binary_metrics
from skymood.operators.posts import earliest_delivery, label_by_emoticon
from skymood.operators.spelling import correct_spelling as _correct_spelling
from skymood.plans.store import load_or_train, save_trained
from skymood.sources.lines import corpus_line_rejects as _corpus_rejects
from skymood.sources.lines import parse_labelled_csv as _parse_csv
from skymood.sources.tables import read_table

SPLIT_SEED = 42
EMOTICON_MODEL = "emoticon-sentiment"
LABELLED_MODEL = "labelled-sentiment"
TUNED_MODEL = "tuned-emoticon-sentiment"


# --- corpora -----------------------------------------------------------------

def labelled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled CSV lines of both files as ``line_no, source, raw_text, label``."""
    return _prepare_labelled(read_table(spark, folder, "corpus_lines"))


def prepare_labelled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled corpus of both files, neutral rows dropped, label 0.0 or 1.0."""
    return labelled_corpus(spark, folder)


def prepare_emoticon_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The emoticon-labelled corpus of distinct stripped texts."""
    return emoticon_corpus(spark, folder)


def parse_labelled_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment (0, 2 or 4) and text of every well-formed labelled line."""
    return _parse_csv(read_table(spark, folder, "corpus_lines"))


def corpus_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed labelled lines with the first failing check."""
    return _corpus_rejects(read_table(spark, folder, "corpus_lines"))


def emoticon_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stripped emoticon texts with labels from their emoticons."""
    return _prepare_emoticon(read_table(spark, folder, "emo_lines"))


def strip_retweet_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Each collected emoticon line next to its text without the retweet mark and edge blanks."""
    lines = read_table(spark, folder, "emo_lines")
    return lines.select("batch_time", "line", strip_retweet("line").alias("stripped"))


def repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Collected texts captured twice or more, with their counts and first and last batch."""
    return _repeated_texts(read_table(spark, folder, "emo_lines"))


def collection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: collected lines, distinct texts, and distinct texts labelled positive or negative."""
    return _collection_summary(read_table(spark, folder, "emo_lines"))


def approx_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: exact line count and an estimate of distinct texts that stays cheap at any volume."""
    return _approx_distinct(read_table(spark, folder, "emo_lines"))


def count_emoticon_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every collected emoticon line, repeats and empty lines included."""
    return read_table(spark, folder, "emo_lines").agg(F.count(F.lit(1)).alias("n_lines"))


def token_counts_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and texts per label and term over the emoticon corpus: the naive Bayes
    sufficient statistics."""
    return _token_counts(emoticon_corpus(spark, folder))


def correct_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Likely misspellings among the emoticon corpus terms, each with the common term it stands for,
    to shrink the model's feature space."""
    counts = token_counts_by_label(spark, folder).groupBy(F.col("token").alias("term")).agg(
        F.sum("n_occurrences").alias("n_occurrences"))
    return _correct_spelling(counts)


def fit_naive_bayes_model(spark: SparkSession, folder: str) -> DataFrame:
    """Priors and per-term likelihoods of the exact-vocabulary model."""
    return naive_bayes_table(emoticon_corpus(spark, folder))


def split_labelled_corpus(spark: SparkSession, folder: str, seed: int = SPLIT_SEED) -> DataFrame:
    """A reproducible 90/10 train/test assignment of the labelled training rows, by a seeded hash
    of line_no."""
    training = labelled_corpus(spark, folder).where(F.col("source") == "training")
    return assign_split(training, ["line_no"], (0.9, 0.1), seed).select("line_no", "part")


def corpus_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per corpus and label, with the label's share of its corpus."""
    labelled = labelled_corpus(spark, folder).select(F.col("source").alias("corpus"), "label")
    emo = emoticon_corpus(spark, folder).select(F.lit("emoticon").alias("corpus"), "label")
    counts = labelled.unionByName(emo).groupBy("corpus", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("corpus"))
    return counts.select("corpus", "label", "n_rows", (F.col("n_rows") / total).alias("share"))


# --- training ----------------------------------------------------------------

METRICS_SCHEMA = ("n_train bigint, n_test bigint, accuracy double, area_under_roc double, "
                  "area_under_pr double")


def _fit_and_evaluate(spark: SparkSession, corpus: DataFrame, is_train, evaluate: bool = True):
    """Fit on the rows where ``is_train`` holds, evaluate on the others.

    The corpus is persisted for the duration: model fitting makes several
    passes over its input, and without the cache each pass would redo the
    parsing and deduplication. The one-row metrics are computed before the
    cache is released.
    """
    corpus = corpus.withColumn("_train", is_train).persist()
    try:
        train = corpus.where("_train").drop("_train")
        test = corpus.where(~F.col("_train")).drop("_train")
        model = fit_sentiment(train)
        if not evaluate:
            return model, None
        n_train = train.count()
        m = binary_metrics(score(test, model)).first()
        row = (n_train, m["n_test"], m["accuracy"], m["area_under_roc"], m["area_under_pr"])
    finally:
        corpus.unpersist()
    return model, spark.createDataFrame([row], METRICS_SCHEMA)


def with_part(texts: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add the part of each text in the emoticon model's 90/10 split, the same wherever the text occurs."""
    return assign_split(texts, ["raw_text"], (0.9, 0.1), seed)


def train_emoticon_model(spark: SparkSession, folder: str, seed: int = SPLIT_SEED, evaluate: bool = True):
    """Fit on a seeded 90/10 split of the emoticon corpus; returns (model, metrics)."""
    corpus = with_part(emoticon_corpus(spark, folder), seed)
    return _fit_and_evaluate(spark, corpus, F.col("part") == "train", evaluate)


def train_labelled_model(spark: SparkSession, folder: str):
    """Fit on the labelled training file, evaluate on the test file."""
    corpus = labelled_corpus(spark, folder).where(F.col("source").isin("training", "test"))
    return _fit_and_evaluate(spark, corpus, F.col("source") == "training")


def _fit_emoticon(spark: SparkSession, folder: str) -> PipelineModel:
    return train_emoticon_model(spark, folder, evaluate=False)[0]


def emoticon_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved emoticon sentiment model for this input folder (the model
    train_emoticon_sentiment fits: same corpus, split and seed)."""
    return load_or_train(spark, EMOTICON_MODEL, folder, _fit_emoticon)


def train_emoticon_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the emoticon-labelled model on a seeded 90/10 split, save it for the scoring jobs and
    report its holdout metrics."""
    model, metrics = train_emoticon_model(spark, folder)
    save_trained(spark, EMOTICON_MODEL, folder, model)
    return metrics


def tune_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated accuracy of the emoticon model's settings; the best one is trained on the whole
    corpus and saved beside the model in use."""
    corpus = emoticon_corpus(spark, folder).persist()
    try:
        results = cross_validate(corpus)
        best = results.where("chosen").first()
        save_trained(spark, TUNED_MODEL, folder, fit_sentiment(corpus, smoothing=best.smoothing, idf=best.idf))
    finally:
        corpus.unpersist()
    return results


def train_labelled_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the labelled model on the training file, save it and report its metrics on the test
    file."""
    model, metrics = train_labelled_model(spark, folder)
    save_trained(spark, LABELLED_MODEL, folder, model)
    return metrics


def evaluate_emoticon_model_on_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """How well the emoticon-trained model predicts hand-given labels."""
    test = labelled_corpus(spark, folder).where(F.col("source") == "test")
    return binary_metrics(score(test, emoticon_model(spark, folder)))


def _right(condition=None) -> F.Column:
    """Share of rows predicted as labelled, among those where ``condition`` holds."""
    right = (F.col("prediction") == F.col("label")).cast("double")
    return F.avg(right if condition is None else F.when(condition, right))


def compare_negation_handling(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the emoticon model with 'not' dropped as a stop word and with 'not' joined to the
    word it negates, on the same texts."""
    corpus = with_part(emoticon_corpus(spark, folder)).select(
        "raw_text", "label", (F.col("part") == "train").alias("learned"), model_terms("raw_text").alias("plain"),
        F.expr(marked_tokens_sql("raw_text")).alias("marked"))
    corpus = corpus.withColumn("joined", F.expr(negated_terms_sql("marked"))).drop("marked")
    corpus = corpus.withColumn("negated", F.exists("joined", lambda t: t.startswith(NEGATED_PREFIX))).persist()
    rows = []
    try:
        n_train = corpus.where("learned").count()
        for negation, terms in ((False, "plain"), (True, "joined")):
            model = fit_sentiment(corpus.where("learned"), negation=negation)
            tested = score(corpus.where("not learned").select("raw_text", "label", "negated"), model).agg(
                F.count(F.lit(1)).alias("n"), _right().alias("accuracy"), F.count(F.when(F.col("negated"), 1)).alias("n_negated"),
                _right(F.col("negated")).alias("negated_accuracy")).first()
            n_terms = corpus.select(F.explode(terms)).distinct().count()
            rows.append((negation, n_train, tested.n, n_terms, tested.accuracy, tested.n_negated, tested.negated_accuracy))
    finally:
        corpus.unpersist()
    return spark.createDataFrame(rows, "negation boolean, n_train bigint, n_test bigint, n_terms bigint, accuracy double, "
                                       "n_negated bigint, negated_accuracy double")


def model_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of collection: how often the saved emoticon model agrees with the emoticons of the
    day's texts, over all of them and over those it didn't learn from."""
    lines = read_table(spark, folder, "emo_lines")
    texts = lines.select(utc_date("batch_time").alias("day"), strip_retweet("line").alias("raw_text")).distinct()
    labelled = with_part(label_by_emoticon(texts))
    held_out = F.col("part") == "test"
    return score(labelled, emoticon_model(spark, folder)).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_texts"), F.count(F.when(F.col("label") == 1, 1)).alias("n_positive"), _right().alias("accuracy"),
        F.count(F.when(held_out, 1)).alias("n_holdout"), _right(held_out).alias("holdout_accuracy"))


def emoticon_accuracy_without_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the saved emoticon model on all test texts, on those whose terms no training text
    has, and on these without their emoticons: the kind of text that it scores in practice."""
    corpus = with_part(emoticon_corpus(spark, folder)).withColumn("terms", model_terms("raw_text"))
    learned = corpus.where("part = 'train'").select("terms")
    tested = corpus.where("part = 'test'").join(
        learned.distinct().withColumn("seen", F.lit(True)), "terms", "left").select("raw_text", "label", F.col("seen").isNull().alias("unseen"))
    texts = tested.select("label", "unseen", F.inline(F.array(
        F.struct(F.col("raw_text"), F.lit(False).alias("unmarked")), F.struct(replace_terms("raw_text").alias("raw_text"), F.lit(True).alias("unmarked")))))
    scored = score(texts, emoticon_model(spark, folder))
    unmarked = F.col("unmarked")
    sets = {"all": ~unmarked, "unseen": ~unmarked & F.col("unseen"), "unmarked": unmarked & F.col("unseen")}
    return scored.agg(F.array(*[
        F.struct(F.lit(name).alias("test_set"), F.count(F.when(chosen, 1)).alias("n_texts"), _right(chosen).alias("accuracy"))
        for name, chosen in sets.items()]).alias("sets")).select(F.inline("sets"))


# --- scoring -----------------------------------------------------------------

def score_feed_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery scored by the saved emoticon model: polarity and predicted class."""
    feed = read_table(spark, folder, "post_feed").select("post_id", "feed", "received_at", "raw_text")
    scored = score(feed, emoticon_model(spark, folder))
    return scored.select("post_id", "feed", "received_at", "polarity", "prediction")


def hourly_sentiment_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Mean polarity and distinct posts per UTC hour of creation and language tag,
    from the emoticon model's scores of the whole feed: the daily mood cycle
    per language."""
    feed = read_table(spark, folder, "post_feed").where(F.col("created_ms").isNotNull() & F.col("post_id").isNotNull())
    posts = earliest_delivery(feed, ["created_ms", "lang", "raw_text"])  # replays and other feeds don't count again
    scored = score(posts.select("created_ms", "lang", "raw_text"), emoticon_model(spark, folder))
    hour = F.timestamp_millis(F.col("created_ms") - F.pmod("created_ms", F.lit(3600000)))
    return scored.groupBy(hour.alias("hour"), "lang").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("polarity").alias("mean_polarity"),
        F.avg("prediction").alias("share_positive"))
