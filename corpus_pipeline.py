"""Prepare a text corpus for training: clean it, drop near duplicates, hide secrets and pack its tokens.

Every stage takes ``(spark, docs, folder)`` and all documents that the stage
before kept. ``run`` writes each stage's result and reads it again, so a lost
executor costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.llm import queries
from skymood.llm.likely import mark_likely
from skymood.llm.ngram_join import similar_documents
from skymood.llm.packing import pack_documents
from skymood.llm.quality import quality_score, with_statistics
from skymood.llm.secret_scan import redact, scan_secrets
from skymood.llm.storage import written
from skymood.llm.toxicity import toxicity_score
from skymood.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    statistics = written(with_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics"), "quality")
    model = queries.quality_model(statistics, read_table(spark, folder, "labels"))
    # Statistics are computed again rather than joined: that is cheaper than moving the texts.
    good = quality_score(model, F.col("_statistics")) >= queries.GOOD_FROM
    return with_statistics(docs, into="_statistics").where(good).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity lexicon rejects."""
    model = queries.toxicity_model(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = written(similar_documents(docs), "groups")
    others = groups.where("class_id <> doc_id").select("doc_id")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    # Only texts that may have to go are moved.
    marked = mark_likely(docs, others.union(repeated), "doc_id", "_likely")
    doubtful = marked.where("_likely").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return marked.where("not _likely").unionByName(doubtful).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by their kind and adjust the texts' lengths."""
    found = scan_secrets(docs, into="_secrets")
    hidden = found.withColumn("text", redact(F.col("text"), F.col("_secrets")))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training windows."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
