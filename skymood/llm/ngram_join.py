"""Similarity join of documents on their word n-grams, by chosen paths.

Sets of n-grams are embedded into short sketches of minimum hashes. A run
splits all sets recursively: a node samples coordinates of the sketch, and sets
that share the value there go on together. Sets in one leaf are compared
exactly. Similar sets share most values, so a run brings nearly all of them
together, and runs are repeated until the wanted recall; unlike ones part early.

Documents with the same n-grams are one set with a weight. A pair is compared
only in the first leaf it shares, and leaves with the same members only once.
Large leaves are cut into blocks whose pairs are separate tasks, and a task
returns a number of links and one link of a spanning tree per set, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.llm.components import component_labels
from skymood.llm.likely import mark_likely
from skymood.llm.storage import written
from skymood.llm.text_bytes import mix, slices, words

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999  # of pairs right at the similarity; more similar ones are found more surely
SKETCH = 64
BRANCHES = 2  # coordinates that a node samples
BLOCK = 512  # sets of one leaf that meet in a task, at most twice


def shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct 32-bit hashes of the word n-grams of each text.

    A text with fewer than ``size`` words has one n-gram of all of them, and a
    text without words none.
    """
    for part in slices(texts):
        hashes, owner = words(part)
        ends = np.searchsorted(owner, np.arange(part.rows + 1))
        grams = hashes.copy()
        for k in range(1, size):
            grams[:-k] = grams[:-k] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:]
        grams = (mix(grams) >> np.uint64(32)).astype(np.uint32)
        for start, end in zip(ends, ends[1:]):
            if end - start >= size:
                yield np.unique(grams[start:end - size + 1])
            else:
                whole = hashes[start:end] * np.uint64(2) + np.uint64(1)
                yield (mix(np.bitwise_xor.reduce(mix(whole * np.arange(1, len(whole) + 1, dtype=np.uint64)), keepdims=True))
                       >> np.uint64(32)).astype(np.uint32) if len(whole) else np.zeros(0, np.uint32)


_FACTORS = (mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def sketch(grams: np.ndarray) -> np.ndarray:
    """Minimum of the set under each of SKETCH hash functions."""
    out = np.empty(SKETCH, np.uint32)
    for i, factor in enumerate(_FACTORS):
        out[i] = ((grams ^ (grams >> np.uint32(15))) * factor).min()
    return out


def leaves(sketches: np.ndarray, runs: int, depth: int) -> np.ndarray:
    """Leaf that each set reaches at every slot: ``runs`` times BRANCHES to the power of ``depth`` columns.

    Which coordinates a node samples depends on its path only, so sets that
    are together in a node are split in the same way.
    """
    rows = np.arange(len(sketches))
    paths = [mix(np.full(len(sketches), run + 1, np.uint64)) for run in range(runs)]
    for _ in range(depth):
        split = []
        for path in paths:
            for branch in range(BRANCHES):
                chosen = mix(path + np.uint64(branch + 1))
                value = sketches[rows, (chosen % np.uint64(SKETCH)).astype(int)]
                split.append(mix(chosen ^ (value.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)))
        paths = split
    return np.column_stack(paths).view(np.int64)


def plan(sets: int, similarity: float, recall: float) -> tuple[int, int]:
    """Runs and depth: deeper trees keep the leaves of many sets small, more runs keep the recall."""
    depth = 3 + max(0, math.ceil(math.log(max(sets, 1) / 1e6, 30)))
    meet = 1.0
    for _ in range(depth):
        meet = 1 - (1 - similarity * meet) ** BRANCHES
    return math.ceil(math.log(1 - recall) / math.log(1 - meet)), depth


def compare_leaf(own: pd.DataFrame, other: pd.DataFrame | None, slot: int, similarity: float) -> pd.DataFrame:
    """Links of one block (``other`` is None) or between two blocks of a leaf.

    Returns, for each set with a link, the weight of its partners and the
    smallest set that links lead to within these blocks.
    """
    table = own if other is None else pd.concat([own, other], ignore_index=True)
    ids, weights = table["id"].to_numpy(), table["weight"].to_numpy()
    paths = np.stack(table["leaves"].to_numpy())
    grams = [np.frombuffer(g, np.uint32) for g in table["grams"]]
    sizes = np.array([len(g) for g in grams])
    _, flat = np.unique(np.concatenate(grams), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(flat.max() + 1, np.int32)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(own)):
        first = i + 1 if other is None else len(own)
        if first == len(ids):
            continue
        new = (paths[first:, :slot] != paths[i, :slot]).all(axis=1)  # the pair hasn't met before
        fits = np.minimum(sizes[first:], sizes[i]) >= similarity * np.maximum(sizes[first:], sizes[i])
        if not (new & fits).any():
            continue
        marked[flat[starts[i]:starts[i + 1]]] = 1
        shared = np.add.reduceat(marked[flat[starts[first]:]], starts[first:-1] - starts[first])
        marked[flat[starts[i]:starts[i + 1]]] = 0
        like = new & (shared >= similarity * (sizes[first:] + sizes[i] - shared) - 1e-9)
        found = first + np.flatnonzero(like)
        links[i] += weights[found].sum()
        links[found] += weights[i]
        for j in found:
            a, b = top(i), top(j)
            low, high = (a, b) if ids[a] < ids[b] else (b, a)
            root[high] = low
    linked = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[linked], "links": links[linked],
                         "towards": [ids[top(i)] for i in linked] if len(linked) else np.zeros(0, np.int64)})


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WORDS,
                      similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of at least ``similarity``.

    Returns one row per distinct key: the key (bigint), ``class_id`` (the smallest
    key that links lead to, its own without links) and ``n_links`` (other
    documents that are directly similar, copies included). Texts without words
    are similar to nothing. Rows without a key are left out, and of rows that
    repeat a key with other texts one counts.
    """
    spark = docs.sparkSession

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.columns
            at, rows, low, high, sets = 0, [], [], [], []
            for grams in shingles(texts, size):
                if len(grams):
                    values = mix(grams.astype(np.uint64) + np.uint64(1 << 40))
                    rows.append(at)
                    low.append(np.add.reduce(values).view(np.int64))
                    high.append(np.bitwise_xor.reduce(mix(values)).view(np.int64))
                    sets.append(grams.tobytes())
                at += 1
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(rows, pa.int64())), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(sets, pa.binary())], names=["id", "low", "high", "grams"])

    keyed = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    embedded = written(keyed.mapInArrow(embed, "id bigint, low bigint, high bigint, grams binary"), "ngrams")
    # One set for all documents with the same n-grams.
    members = embedded.groupBy("id").agg(F.min(F.struct("low", "high")).alias("set")).select("id", "set.*")
    copies = members.groupBy("low", "high").agg(F.min("id").alias("set_id"), F.count("*").alias("weight"))
    copies = written(copies, "ngrams")
    runs, depth = plan(copies.count(), similarity, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(grams, np.uint32) for grams in batch.column("grams").to_pylist()]
            if sets:
                paths = leaves(np.stack([sketch(grams) for grams in sets]), runs, depth)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("low"), batch.column("high"),
                     pa.array(list(paths), pa.list_(pa.int64()))], names=["id", "low", "high", "leaves"])

    placed = written(embedded.select("id", "low", "high", "grams").mapInArrow(
        place, "id bigint, low bigint, high bigint, leaves array<bigint>")
        .join(copies.select("low", "high", F.col("set_id").alias("id"), "weight"), ["id", "low", "high"], "left_semi"), "ngrams")
    stays = placed.select("id", F.posexplode("leaves").alias("slot", "leaf"))
    crowded = (stays.groupBy("slot", "leaf")
               .agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
               .where("n > 1")
               # Leaves with the same members bring nothing new after the first.
               .groupBy("n", "who").agg(F.min(F.struct("slot", "leaf")).alias("at")).select("at.*", "n"))
    met = written(stays.join(crowded, ["slot", "leaf"]), "ngrams")
    needed = met.select("id").distinct()
    bodies = (mark_likely(embedded, needed, "id", "likely").where("likely").drop("likely")
              .join(needed, "id", "left_semi").join(placed.select("id", "low", "high", "leaves"), ["id", "low", "high"])
              .join(copies.select(F.col("set_id").alias("id"), "low", "high", "weight"), ["id", "low", "high"])
              .select("id", "weight", "leaves", "grams").dropDuplicates(["id"]))
    # A leaf of many sets is cut into blocks; each pair of blocks is a group.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id", "slot"), blocks).cast("int")
    tasks = (met.withColumn("blocks", blocks).withColumn("block", block)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "slot", "leaf", "block", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b, slot = int(group["a"].iat[0]), int(group["b"].iat[0]), int(group["slot"].iat[0])
        own = group[group["block"] == a]
        return compare_leaf(own.reset_index(drop=True), None if a == b else group[group["block"] == b], slot, similarity)

    found = written(tasks.join(bodies, "id").groupBy("slot", "leaf", "a", "b")
                    .applyInPandas(compare, "id bigint, links bigint, towards bigint"), "ngrams")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = component_labels(found.select(F.col("id").alias("a"), F.col("towards").alias("b")))
    classes = (copies.join(totals.withColumnRenamed("id", "set_id"), "set_id", "left")
               .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("low", "high", F.coalesce("component", "set_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    grouped = members.join(classes, ["low", "high"]).select("id", "class_id", "n_links")
    return (keyed.select("id").distinct().join(grouped, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")))
