"""Whitening, hard negatives and repeated lines against brute force."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from skymood.llm import whitening
from skymood.llm.hard_negatives import mine_hard_negatives, one_bit_codes, product_intervals, random_rotation
from skymood.llm.line_dedup import keep_bitmaps, keep_lines
from skymood.llm.whitening import whiten, whitened_components


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(3)
    mixed = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 50).astype(int) + 10 ** 9
    mixed[:, 5] = 7  # has no variance
    mixed[1] = mixed[0]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(mixed)] + [(300, None, "x", 1), (None, mixed[2].tolist(), None, None)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, _at string, n int")
    found = whiten(table, 9)
    x = np.vstack([mixed, mixed[2]]).astype(object)
    n = len(x)
    assert found.n == n and len(found.variances) == 5 and found.identity_error < 1e-9
    got = {row.id: row for row in found.rows.collect()}
    assert got.keys() == {*range(300), None}
    differences = n * x - x.sum(axis=0)
    assert [got[i].deviation for i in range(300)] == [int(sum(d ** 2)) for d in differences[:300]]
    centred = differences.astype(float) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, :0:-1] / np.sqrt(values[:0:-1])
    have = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(np.abs(have), np.abs(want[:300]), atol=1e-6)
    assert np.allclose(have.T @ have / n + np.outer(got[None].whitened, got[None].whitened) / n, np.eye(5), atol=1e-6)


def test_whitening_without_rows_or_variance(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "id long, vector array<long>")
    assert sorted(whiten(table, 2).rows.collect()) == [(1, 0, []), (2, 0, [])]
    assert whitened_components(table, 2).count() == 0
    assert whitened_components(table.limit(0), 2).columns == whitened_components(table, 2).columns
    large = spark.createDataFrame([(1, [2 ** 62, 0]), (2, [-2 ** 62, 0]), (3, [2 ** 62, 0])], "id long, vector array<long>")
    assert [row.deviation for row in whiten(large, 2).rows.collect()] == [None] * 3


def test_blocks_are_kept_while_they_are_multiplied(spark, monkeypatch):
    blocks, levels, scatter = [], [], whitening._scatter

    def noted(matrix):
        blocks.append(matrix._java_matrix_wrapper._java_model.blocks())
        levels.append(blocks[-1].getStorageLevel().useDisk())
        return scatter(matrix)

    monkeypatch.setattr(whitening, "_scatter", noted)
    whiten(spark.createDataFrame([(i, [i, i * i % 7, 3]) for i in range(20)], "id long, vector array<long>"), 2)
    assert levels == [True, True]
    assert not any(kept.getStorageLevel().useDisk() for kept in blocks)


def test_products_lie_in_their_intervals():
    rng = np.random.default_rng(4)
    for size in (1, 3, 64, 70):
        vectors = np.vstack([rng.integers(-50, 50, (200, size)), np.zeros((1, size), int), np.full((1, size), 9)])
        rotation = random_rotation(size)
        codes = one_bit_codes(vectors @ rotation)
        for query in vectors[-12:]:
            estimate, off = product_intervals(query @ rotation, *codes)
            assert (np.abs(estimate - vectors @ query) <= off).all()
        if size == 64:
            assert off.mean() < 0.3 * np.sqrt(query @ query) * np.sqrt((vectors ** 2).sum(axis=1)).mean()


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-4, 9, (240, 12))
    vectors[100:110] = vectors[0]  # ties
    labels = rng.integers(0, 3, 240)
    rows = [(i, int(label), v.tolist(), 0) for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(240, None, [1] * 12, 0), (None, 1, [1] * 12, 0), (241, 1, None, 0), (242, 1, [], 0), rows[0], rows[7]]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>, rank int")
    want = []
    for a in range(0, 240, 40):
        score = (vectors @ vectors[a]).tolist()
        best = lambda allowed, k: sorted(allowed, key=lambda i: (-score[i], i))[:k]
        for p in best([i for i in range(240) if i != a and labels[i] == labels[a]], 3):
            near = [i for i in range(240) if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            want += [(a, p, r, i, score[p], score[i]) for r, i in enumerate(best(near, 6), 1)]
    got = mine_hard_negatives(table, F.col("id") % 40 == 0, positives=3, negatives=6, percent=(50, 95))
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 50
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


# Made-up documents whose lines repeat across and within them.
REPEATED = [
    (3, "A common line here\nonly in three\nshort"),
    (1, "  a COMMON line here\t\n\nshort\na common line here"),
    (2, "short\nA common line here \n\nOnly  in two, twice\nOnly  in two, twice\n"),
    (5, None), (4, ""), (None, "a common line here"), (3, "Another text of three\na common line here"),
    (3, "A common line here\nonly in three\nshort"), (6, "ÄÖÜ common line\n" + "x" * 300_000), (7, "äöü common line\n" + "X" * 300_000),
]


def test_repeated_lines_go(spark):
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in REPEATED], "doc_id int, text string, line int, keep string")
    bitmaps = keep_bitmaps(docs)
    got = sorted(((r.doc_id or 0, r.n_lines, r.n_dropped) for r in bitmaps.collect()))
    assert got == [(0, 1, 0), (1, 4, 0), (2, 6, 1), (3, 2, 1), (3, 3, 1), (3, 3, 1), (4, 1, 0), (5, 1, 0), (6, 2, 0), (7, 2, 1)]
    two = bitmaps.where("doc_id = 2").first()
    assert np.unpackbits(np.frombuffer(zlib.decompress(two.keep), np.uint8))[:6].tolist() == [1, 0, 1, 1, 1, 1]
    texts = sorted((r.doc_id or 0, r.text) for r in keep_lines(docs, bitmaps).collect())
    assert texts == sorted([(0, REPEATED[5][1]), (1, REPEATED[1][1]), (2, "short\n\nOnly  in two, twice\nOnly  in two, twice\n"),
                            (3, "only in three\nshort"), (3, "only in three\nshort"), (3, "Another text of three"), (4, ""), (5, ""),
                            (6, REPEATED[8][1]), (7, "äöü common line")])
    assert keep_lines(docs.limit(0), keep_bitmaps(docs.limit(0))).count() == 0


def test_one_line_over_many_tasks(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("the line of all documents\n"), F.when(F.col("id") % 2 == 0, F.lit("the line of even ones")).otherwise(F.col("id").cast("string"))).alias("text"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = dict(keep_bitmaps(docs).select("doc_id", "n_dropped").collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got == {i: (i > 0) + (i > 0 and i % 2 == 0) for i in range(4000)}
