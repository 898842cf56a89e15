"""Likely misspellings: rare terms one letter away from a common one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_LETTERS = 4
TIMES_AS_COMMON = 10
ANY_LETTER = "*"


def correct_spelling(terms: DataFrame, least_letters: int = LEAST_LETTERS, times: int = TIMES_AS_COMMON) -> DataFrame:
    """Map each likely misspelling to the common term it stands for.

    ``terms`` has distinct ``term`` and ``n_occurrences``; only terms of the
    letters a to z take part. A term of at least ``least_letters`` letters is a
    misspelling of one that is ``times`` as frequent or more and differs by one
    inserted, deleted or replaced letter. Returns ``term``, ``n_occurrences``, ``correction``
    (the most frequent one, then the first in alphabetical order) and
    ``correction_occurrences``. Corrections aren't chained.

    Terms meet at shared patterns instead of being compared in pairs: with any
    one letter replaced by a wildcard, with it left out, and as they are. The
    terms of one pattern differ in one letter, so there are few of them however
    large the vocabulary is, and each needs only the pattern's best.
    """
    words = terms.where(F.col("term").rlike("^[a-z]+$")).select("term", "n_occurrences")
    places = F.sequence(F.lit(1), F.length("term"))
    around = lambda i, middle: F.concat(F.substring("term", F.lit(1), i - 1), F.lit(middle), F.substring("term", i + 1, F.length("term")))
    role = lambda keys, name: F.transform(keys, lambda key: F.struct(key.alias("pattern"), F.lit(name).alias("role")))
    patterns = F.concat(role(F.transform(places, lambda i: around(i, ANY_LETTER)), "same length"),
                        role(F.array_distinct(F.transform(places, lambda i: around(i, ""))), "longer"),
                        role(F.array("term"), "shorter"))
    meeting = words.select("term", "n_occurrences", F.inline(patterns))
    best = lambda name: F.min(F.when(F.col("role") == name, F.struct((-F.col("n_occurrences")).alias("rarity"), F.col("term").alias("word")))
                              ).over(Window.partitionBy("pattern"))
    found = meeting.withColumn("best", F.when(F.col("role") == "same length", best("same length"))
                               .when(F.col("role") == "longer", best("shorter")).otherwise(best("longer")))
    return (found.where((F.length("term") >= least_letters) & (-F.col("best.rarity") >= times * F.col("n_occurrences")))
            .groupBy("term", "n_occurrences").agg(F.min("best").alias("best"))
            .select("term", "n_occurrences", F.col("best.word").alias("correction"), (-F.col("best.rarity")).alias("correction_occurrences")))
