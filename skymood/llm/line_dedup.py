"""Drop lines that an earlier document holds already, without moving any text.

Lines travel as hashes with their document and position. They are dealt out by
ranges of hash, document and position and sorted, so a task streams through
each line's occurrences and knows the first document at once. A very common
line may span many tasks; their first and last lines are settled afterwards
from one row a task. What comes back is a compressed bitmap for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymood.llm.likely import mark_likely
from skymood.llm.storage import written

SHORTEST = 10  # code points of a line that can be dropped
BLANKS = " \t\n\v\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ORDER = ["high", "low", "doc", "line"]
DROPPED, UNSETTLED, FIRST = range(3)  # kinds of rows that a task returns


def line_key(line: Column) -> Column:
    """What lines are compared by: without blanks at both ends and with A to Z in lower case."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    # Lower case is the same for lines of ASCII characters, and much faster.
    return F.when(F.octet_length(trimmed) == F.length(trimmed), F.lower(trimmed)).otherwise(F.translate(trimmed, CAPITALS, CAPITALS.lower()))


def _line_count(text: str) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("bigint")


def _line_hashes(docs: DataFrame, shortest: int) -> DataFrame:
    lines = docs.select("doc", "text_hash", F.posexplode(F.split("text", "\n")).alias("line", "body"))
    lines = lines.select("doc", "text_hash", "line", line_key(F.col("body")).alias("key"))
    # Two hashes of 64 bits, so that different lines never meet in practice.
    return lines.where((F.length("key") >= shortest) & F.col("doc").isNotNull()).select(
        F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), "doc", "text_hash", "line")


def _stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines that go, from sorted ones. A task can't know where its first line began: it returns all of these."""
    last, first, runs = None, None, 0  # the latest line, its first document here, and the lines begun so far
    for batch in batches:
        if not len(batch):
            continue
        hashes, docs = batch[["high", "low"]].to_numpy(), batch["doc"].to_numpy()
        begins = np.empty(len(batch), bool)
        begins[0] = last is None or (hashes[0] != last).any()
        begins[1:] = (hashes[1:] != hashes[:-1]).any(axis=1)
        run = np.cumsum(begins)
        firsts = np.concatenate([docs[:1] if first is None else [first], docs[begins]])[run]
        leading = run + runs == 1
        yield batch.assign(kind=np.where(leading, UNSETTLED, DROPPED))[leading | (docs != firsts)]
        if runs == 0:
            yield batch[:1].assign(kind=FIRST)
        last, first, runs = hashes[-1], firsts[-1], runs + int(run[-1])
    if last is not None:
        yield batch[-1:].assign(doc=[first], kind=FIRST)


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series, n_lines: pd.Series) -> pd.Series:
    def pack(lines, size):
        keep = np.ones(size, bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(lines, size) for lines, size in zip(dropped, n_lines)])


@F.pandas_udf(T.StringType())
def _kept(text: pd.Series, keep: pd.Series) -> pd.Series:
    def cut(body: str, packed: bytes) -> str:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))
        return "\n".join(line for line, stays in zip(body.split("\n"), bits) if stays)

    return pd.Series([cut(*row) for row in zip(text, keep)])


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(key).alias("doc"), F.hash(body).alias("text_hash"), body.alias("text"))


def keep_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Which lines of every document stay when repeated ones go.

    Lines are compared by ``line_key``. One of at least ``shortest`` code points
    that several documents hold stays only in the document with the smallest
    key, there as often as it occurs. Returns a row for each row of ``docs``: the key, ``text_hash``,
    ``n_lines``, ``n_dropped`` and ``keep``, a bit for each line (``zlib``, first line
    first). A null or empty text is one empty line. Rows that repeat a key are
    one document; ``text_hash`` tells their texts apart. A document without a key keeps its
    lines and takes none from others. Other columns are ignored, and an empty
    table gives an empty result.
    """
    texts = _texts(docs, key, text)
    # Written first, as finding the ranges reads them once more.
    lines = written(_line_hashes(texts, shortest), "line-hashes").repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    schema = T.StructType([*lines.schema.fields, T.StructField("kind", T.IntegerType())])
    found = written(lines.mapInPandas(_stream, schema), "repeated-lines")
    # At most two rows a task, whatever the number of lines.
    first = found.where(F.col("kind") == FIRST).groupBy("high", "low").agg(F.min("doc").alias("first"))
    dropped = (found.where(F.col("kind") != FIRST).join(F.broadcast(first), ["high", "low"], "left")
               .where((F.col("kind") == DROPPED) | (F.col("doc") != F.col("first")))
               .groupBy("doc", "text_hash").agg(F.collect_set("line").alias("dropped")))
    none = F.array().cast("array<int>")
    counted = (texts.select("doc", "text_hash", _line_count("text").alias("n_lines")).join(dropped, ["doc", "text_hash"], "left")
               .withColumn("dropped", F.coalesce("dropped", none)))
    return counted.select(F.col("doc").alias(key), "text_hash", "n_lines",
                          F.size("dropped").cast("bigint").alias("n_dropped"), _bitmap("dropped", "n_lines").alias("keep"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' keys and texts with only the lines that ``keep_bitmaps`` keeps, ``n_lines`` (before) and ``n_dropped``.

    Only texts that may lose lines are moved.
    """
    changed = bitmaps.where("n_dropped > 0").dropDuplicates([key, "text_hash"]).withColumnRenamed(key, "doc")
    marked = mark_likely(_texts(docs, key, text), changed.select("doc"), "doc", "_likely")
    count = _line_count("text")
    same = marked.where("not _likely").select("doc", "text", count.alias("n_lines"), F.lit(0).cast("bigint").alias("n_dropped"))
    cut = marked.where("_likely").join(changed.drop("n_lines").hint("shuffle_hash"), ["doc", "text_hash"], "left").select(
        "doc", F.when(F.col("keep").isNull(), F.col("text")).otherwise(_kept("text", F.coalesce("keep", F.lit(ALL_KEPT)))).alias("text"),
        count.alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"))
    return same.unionByName(cut).withColumnRenamed("doc", key)


ALL_KEPT = zlib.compress(b"")
