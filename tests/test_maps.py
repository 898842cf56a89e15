"""The order-dependent map fold, computed in parallel segments."""

from __future__ import annotations

import random

import pytest

from skymood.operators.maps import fold_map, mean_map


def _fold(values):
    v = 0.0
    for p in values:
        v = (v + p) / 2
    return v


def test_fold_examples(spark):
    df = spark.createDataFrame([(1, 1, 0, 0, 0.8), (2, 1, 0, 0, 0.4), (3, 2, 0, 0, 0.4), (4, 2, 0, 0, 0.8)],
                               "row_no long, cycle long, cell_y int, cell_x int, polarity double")
    got = {r.cycle: (r.n_points, r.level) for r in fold_map(df, "row_no").collect()}
    assert got[1] == (2, pytest.approx(0.4)) and got[2] == (2, pytest.approx(0.5))


@pytest.mark.parametrize("segment_rows", [1, 3, 7, 4096])
def test_segmented_fold_equals_sequential_fold(spark, segment_rows):
    rnd = random.Random(segment_rows)
    rows = []
    for row_no in rnd.sample(range(10000), 300):
        rows.append((row_no, rnd.choice([1, 2]), rnd.choice([0, 1]), 0, rnd.random()))
    df = spark.createDataFrame(rows, "row_no long, cycle long, cell_y int, cell_x int, polarity double")
    got = {(r.cycle, r.cell_y): (r.n_points, r.level) for r in fold_map(df, "row_no", segment_keys=(segment_rows, 5)).collect()}
    for key in got:
        pts = sorted((r[0], r[4]) for r in rows if (r[1], r[2]) == key)
        assert got[key][0] == len(pts)
        assert got[key][1] == pytest.approx(_fold([p for _, p in pts]), rel=1e-12, abs=1e-300)


def test_mean_map(spark):
    df = spark.createDataFrame([(1, 0, 0, 0.2), (1, 0, 0, 0.2), (1, 0, 0, 0.8)],
                               "cycle long, cell_y int, cell_x int, polarity double")
    r = mean_map(df).first()
    assert r.n_points == 3 and r.level == pytest.approx(0.4)
