"""Parsers for the collected text formats.

Three line formats are produced by the collectors and the corpus download:

* located lines ``lat,lon,created_ms,text`` (the text holds no comma),
* the quoted six-field labelled CSV, which is *not* real CSV: it is split at
  every ``","`` and then every quote is removed,
* observation strings ``polarity,temperature,pressure,humidity``.

Each parser has a reject twin that keeps the failing lines with the first
failing check, for quarantine tables. Parsers work on any DataFrame with a
string column, so they serve batch tables, text folders and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.functions.numbers import parse_decimal, parse_integer


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All collected batch folders as text, one row per line: ``line``."""
    paths = [paths] if isinstance(paths, str) else paths
    return spark.read.text(paths).withColumnRenamed("value", "line")


# --- located lines -----------------------------------------------------------

def _geo_fields(line: Column) -> Column:
    pieces = F.split(line, ",", -1)
    return F.struct(
        F.coalesce(F.size(pieces), F.lit(0)).alias("n"),
        parse_decimal(F.get(pieces, 0)).alias("lat"),
        parse_decimal(F.get(pieces, 1)).alias("lon"),
        parse_integer(F.get(pieces, 2)).alias("created_ms"),
        F.get(pieces, 3).alias("raw_text"),
    )


def _geo_reason(f: Column) -> Column:
    return (F.when(f["n"] < 4, "too_few_fields")
            .when(f["lat"].isNull(), "bad_lat")
            .when(f["lon"].isNull(), "bad_lon")
            .when(f["created_ms"].isNull(), "bad_time"))


def parse_geo_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct located lines -> ``lat, lon, created_ms, raw_text``; bad lines drop.

    Deduplication is on the exact line text before parsing, so two different
    lines may still give equal rows.
    """
    parsed = (lines.select(F.col(line_col).alias("line")).distinct()
              .select(_geo_fields(F.col("line")).alias("f")))
    return (parsed.where(_geo_reason(F.col("f")).isNull())
            .select("f.lat", "f.lon", "f.created_ms", "f.raw_text"))


def geo_line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct failing located lines with reason and number of occurrences."""
    counted = lines.groupBy(F.col(line_col).alias("line")).agg(F.count(F.lit(1)).alias("n_rows"))
    with_reason = counted.select("line", "n_rows",
                                 _geo_reason(_geo_fields(F.col("line"))).alias("reason"))
    return with_reason.where(F.col("reason").isNotNull()).select("line", "reason", "n_rows")


# --- labelled CSV ------------------------------------------------------------

SEPARATOR = '","'


def _csv_fields(line: Column) -> Column:
    raw = F.split(line, SEPARATOR, -1)
    # Discard empty trailing pieces of the split, then drop every quote.
    last = F.array_max(F.transform(raw, lambda piece, i: F.when(piece != "", i + 1).otherwise(0)))
    pieces = F.transform(F.slice(raw, 1, last), lambda p: F.replace(p, F.lit('"'), F.lit("")))
    return F.struct(
        F.coalesce(line.contains(SEPARATOR), F.lit(False)).alias("has_sep"),
        F.size(pieces).alias("n"),
        F.exists(pieces, lambda p: p == "").alias("has_empty"),
        parse_decimal(F.get(pieces, 0)).alias("sentiment"),
        F.get(pieces, 5).alias("raw_text"),
    )


def _csv_reason(f: Column) -> Column:
    return (F.when(~f["has_sep"], "no_separator")
            .when(f["n"] < 6, "too_few_fields")
            .when(f["has_empty"], "empty_field")
            .when(f["sentiment"].isNull(), "bad_sentiment"))


def parse_labelled_csv(lines: DataFrame, line_col: str = "line",
                       keep: tuple[str, ...] = ("line_no", "source")) -> DataFrame:
    """Labelled CSV lines -> ``*keep, sentiment, raw_text``; malformed lines drop."""
    parsed = lines.select(*keep, _csv_fields(F.col(line_col)).alias("f"))
    return (parsed.where(_csv_reason(F.col("f")).isNull())
            .select(*keep, F.col("f.sentiment").alias("sentiment"), F.col("f.raw_text").alias("raw_text")))


def corpus_line_rejects(lines: DataFrame, line_col: str = "line",
                        keep: tuple[str, ...] = ("line_no", "source")) -> DataFrame:
    """Failing labelled CSV lines with the first failing check."""
    parsed = lines.select(*keep, _csv_reason(_csv_fields(F.col(line_col))).alias("reason"))
    return parsed.where(F.col("reason").isNotNull())


def normalize_labels(parsed: DataFrame) -> DataFrame:
    """Drop neutral rows (2) and map sentiment 0/4 to label 0.0/1.0."""
    return (parsed.where(F.col("sentiment") != 2)
            .withColumn("label", F.col("sentiment") / 4).drop("sentiment"))


# --- observations ------------------------------------------------------------

OBSERVATION_FIELDS = ("polarity", "temperature", "pressure", "humidity")


def parse_observations(values: DataFrame, value_col: str = "value") -> DataFrame:
    """``polarity,temperature,pressure,humidity`` strings -> four doubles.

    A row is valid with exactly four pieces, each a finite decimal number;
    repeated values stay as separate rows.
    """
    pieces = F.split(F.col(value_col), ",", -1)
    parsed = values.select(F.size(pieces).alias("n"),
                           *[parse_decimal(F.get(pieces, i)).alias(name)
                             for i, name in enumerate(OBSERVATION_FIELDS)])
    ok = (F.col("n") == 4)
    for name in OBSERVATION_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return parsed.where(ok).select(*OBSERVATION_FIELDS)
