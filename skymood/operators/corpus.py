"""Training corpora: labelled CSV, emoticon corpus, splits and term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.functions.lexicon import NEGATIVE_TERMS, POSITIVE_TERMS
from skymood.functions.text import contains_any, model_terms, strip_retweet
from skymood.functions.time import utc_date
from skymood.operators.posts import label_by_emoticon
from skymood.sources.lines import normalize_labels, parse_labelled_csv


def prepare_labelled_corpus(corpus_lines: DataFrame) -> DataFrame:
    """``line_no, source, raw_text, label`` from the quoted six-field lines."""
    return normalize_labels(parse_labelled_csv(corpus_lines)).select(
        "line_no", "source", "raw_text", "label")


def stripped_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``stripped``: the line without its retweet mark and edge blanks."""
    return lines.withColumn("stripped", strip_retweet(line_col))


def prepare_emoticon_corpus(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct stripped texts labelled from their emoticons: ``raw_text, label``.

    Lines are labelled as they came. Stripping takes no emoticon away, and a
    filter on the label of a stripped text would strip it again for each test
    of its emoticons.
    """
    labelled = label_by_emoticon(lines.select(line_col), line_col)
    return labelled.select(strip_retweet(line_col).alias("raw_text"), "label").distinct()


def hash_fraction(*cols, seed: int) -> F.Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the columns."""
    return (F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.lit(seed)), F.lit(1 << 53)).cast("double")
            / F.lit(float(1 << 53)))


def assign_split(df: DataFrame, key_cols: list[str], weights=(0.9, 0.1), seed: int = 42,
                 names=("train", "test")) -> DataFrame:
    """Add ``part``: each row's part depends only on its key and the seed, so
    reruns and repartitioning give the same disjoint, complete split."""
    total = float(sum(weights))
    u = hash_fraction(*key_cols, seed=seed)
    bound, expr = 0.0, None
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < F.lit(bound), F.lit(name)) if expr is None else expr.when(u < F.lit(bound), F.lit(name))
    expr = expr.otherwise(F.lit(names[-1]))
    return df.withColumn("part", expr)


def repeated_texts(lines: DataFrame) -> DataFrame:
    """Stripped texts captured two or more times, with counts and batch range."""
    stripped = lines.where(F.col("line").isNotNull()).select(
        strip_retweet("line").alias("text"), "batch_time")
    return (stripped.groupBy("text")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("batch_time").alias("first_batch"),
                 F.max("batch_time").alias("last_batch"))
            .where(F.col("n_lines") >= 2))


def collection_summary(lines: DataFrame) -> DataFrame:
    """Per UTC day: lines, distinct stripped texts, and distinct texts labelled
    positive or negative by their emoticons.

    One scan: lines reduce to (day, text, count) with a partial aggregate,
    the emoticon tests run once per distinct text, and a small second
    aggregate sums per day.
    """
    daily = lines.select(utc_date("batch_time").alias("day"), strip_retweet("line").alias("text"))
    per_text = daily.groupBy("day", "text").agg(F.count(F.lit(1)).alias("n"))
    pos, neg = contains_any("text", POSITIVE_TERMS), contains_any("text", NEGATIVE_TERMS)
    labelled = per_text.select("day", "n", F.col("text").isNotNull().alias("has_text"),
                               (pos & ~neg).alias("pos"), (neg & ~pos).alias("neg"))
    return labelled.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count(F.when(F.col("has_text"), 1)).alias("n_distinct"),
        F.count(F.when(F.col("pos"), 1)).alias("n_positive"),
        F.count(F.when(F.col("neg"), 1)).alias("n_negative"))


def approx_distinct_texts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact line count and a HyperLogLog++ estimate of distinct
    stripped texts, one pass and no shuffle of the texts themselves."""
    daily = lines.select(utc_date("batch_time").alias("day"), strip_retweet("line").alias("text"))
    return daily.groupBy("day").agg(F.count(F.lit(1)).alias("n_lines"),
                                    F.approx_count_distinct("text", rsd).alias("approx_distinct"))


def term_runs(terms: F.Column) -> F.Column:
    """array<struct<token, occ>>: each distinct term of the array with its
    number of occurrences, by sorting and measuring runs (n log n per row).

    Lambdas below only touch their own arguments; every other array is a
    function argument, so it is evaluated once per row even after the
    optimiser inlines it.
    """
    ordered = F.sort_array(terms, asc=False)  # without the comparison function that array_sort calls
    n = F.size(terms)
    previous = F.concat(F.array(F.lit(None).cast("string")), F.slice(ordered, 1, F.greatest(n - 1, F.lit(0))))
    is_start = F.zip_with(ordered, previous, lambda cur, prev: ~cur.eqNullSafe(prev))
    starts = F.filter(F.transform(is_start, lambda start, at: F.when(start, at)), lambda at: at.isNotNull())
    following = F.concat(F.slice(starts, 2, n), F.array(n))
    counts = F.zip_with(starts, following, lambda first, nxt: nxt - first)
    zipped = F.arrays_zip(F.array_distinct(ordered).alias("token"), counts.alias("occ"))
    return F.when(n > 0, zipped).otherwise(F.slice(zipped, 1, 0))


def token_counts_by_label(corpus: DataFrame, text_col: str = "raw_text") -> DataFrame:
    """Per label and token: total occurrences and number of texts holding it.

    Corpus rows are distinct texts. Each text emits one row per distinct term
    with its count inside the text (sort and count runs), so texts are never
    shuffled and the only shuffle is the partially aggregated (label, token)
    count.
    """
    terms = corpus.select("label", model_terms(text_col).alias("terms"))
    runs = terms.select("label", F.explode(term_runs(F.col("terms"))).alias("r"))
    return runs.groupBy("label", F.col("r.token").alias("token")).agg(
        F.sum("r.occ").cast("bigint").alias("n_occurrences"), F.count(F.lit(1)).alias("n_texts"))


def naive_bayes_table(corpus: DataFrame, smoothing: float = 0.5, labels=(0.0, 1.0),
                      text_col: str = "raw_text") -> DataFrame:
    """Exact multinomial naive Bayes over the corpus vocabulary.

    One row per label and vocabulary token: ``log_prior = ln((n_c + a) /
    (n + K a))`` and ``log_likelihood = ln((count + a) / (T_c + V a))``. Terms
    are counted once: the counts of all labels come together in one row per
    token, which gives the totals as well. The per-label table has K rows and
    is the only side broadcast.
    """
    k = len(labels)
    counts = token_counts_by_label(corpus, text_col)

    def per_label(name: str, values) -> F.Column:
        """One row for each label with its value."""
        return F.inline(F.array(*[F.struct(F.lit(float(x)).alias("label"), value.alias(name)) for x, value in zip(labels, values)]))

    of_label = [F.col("label") == float(x) for x in labels]
    by_token = counts.groupBy("token").agg(*[
        F.coalesce(F.sum(F.when(own, F.col("n_occurrences"))), F.lit(0)).alias(f"occurrences_{i}") for i, own in enumerate(of_label)])
    grid = by_token.select("token", per_label("n_occurrences", [F.col(f"occurrences_{i}") for i in range(k)]))
    totals = grid.groupBy("label").agg(F.count(F.lit(1)).alias("v"), F.sum("n_occurrences").alias("t_c"))
    texts = corpus.agg(F.count(F.lit(1)).alias("n"), *[F.count(F.when(own, 1)).alias(f"texts_{i}") for i, own in enumerate(of_label)])
    texts = texts.select("n", per_label("n_c", [F.col(f"texts_{i}") for i in range(k)]))
    stats = texts.join(totals, "label").select(
        "label", F.log((F.col("n_c") + smoothing) / (F.col("n") + k * smoothing)).alias("log_prior"),
        (F.col("t_c") + F.col("v") * smoothing).alias("denom"))
    return grid.join(F.broadcast(stats), "label").select(
        "label", "token", "log_prior", F.log((F.col("n_occurrences") + smoothing) / F.col("denom")).alias("log_likelihood"))
