"""One function per query over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.llm.html_text import extract_text
from skymood.llm.line_dedup import keep_bitmaps, keep_lines
from skymood.llm.ngram_join import similar_documents
from skymood.llm.packing import pack_documents
from skymood.llm.quality import QualityModel, fit_quality, quality_score, with_statistics
from skymood.llm.secret_scan import KINDS, scan_secrets
from skymood.llm.sentence_pieces import encode_and_decode
from skymood.llm.storage import tokenizer_file, written
from skymood.llm.token_counts import count_section_tokens
from skymood.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from skymood.llm.vector_search import scaled_integers, top_products
from skymood.sources.tables import read_table

GOOD_FROM = 0.3  # quality scores that keep a document
TOXIC_FROM = 0.7
NEIGHBOURS = 10
VECTOR_SCALE = 1024


def _held_out(parts: int, part: int) -> Column:
    """Documents that models never learn from, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def quality_model(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier on labelled documents that aren't held out."""
    known = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_quality(statistics.select("doc_id", "statistics").where(~_held_out(5, 0)).join(known, "doc_id"), "label")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity lexicon on labelled documents that aren't held out."""
    return fit_toxicity(docs, labels.where(~_held_out(3, 1)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document: how likely its label is 1."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    statistics = written(with_statistics(docs).select("doc_id", "statistics"), "quality")
    model = quality_model(statistics, read_table(spark, folder, "labels"))
    scored = statistics.select("doc_id", _held_out(5, 0).alias("held_out"), quality_score(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in every line of every document, from one encoding of the whole text."""
    return count_section_tokens(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without menus, adverts, comments and the like."""
    pages = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Sentence pieces of every document and the text they decode to, as digests."""
    encoded = encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document: how likely its label is 1."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", _held_out(3, 1).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into training windows."""
    return pack_documents(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner products."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("bigint").alias("id"), scaled_integers(F.col("embedding"), VECTOR_SCALE).alias("vector"))
    found = top_products(vectors.where("id % 100 = 0"), vectors, NEIGHBOURS)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and where all of them are."""
    secrets = F.col("secrets")
    count = lambda kind: F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter(secrets, lambda s: s["kind"] != KINDS[-1])
    return scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(joined(known), 256).alias("base_sha256"), joined(secrets).alias("spans"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates that every document is in, and its number of direct links."""
    return similar_documents(read_table(spark, folder, "documents"))


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one holds: how many go, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = keep_lines(docs, written(keep_bitmaps(docs), "keep-bitmaps"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
