"""Forecast cycles, grid cells, map cells and approximate locations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skymood.functions.forecast import grid_url
from skymood.functions.geo import EUROPE, Box, approximate_location, grid_cell, map_shape, mercator_cell, mercator_xy
from skymood.functions.time import cycle_key, cycle_number, forecast_cycle


@pytest.mark.parametrize("ms,key", [
    (1451152799999, "2015122612"), (1451152800000, "2015122618"), (1451606399999, "2015123118"),
    (1451606400000, "2016010100"), (-1, "1969123118"), (0, "1970010100"),
])
def test_cycle_key(spark, ms, key):
    row = spark.range(1).select(cycle_key(F.lit(ms)).alias("k"), cycle_number(F.lit(ms)).alias("n"),
                                F.unix_millis(forecast_cycle(F.lit(ms))).alias("c")).first()
    assert row.k == key and row.n == int(key)
    assert row.c <= ms < row.c + 6 * 3600 * 1000


def test_cycle_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(cycle_key(F.lit(1451152800000)).alias("k")).first().k == "2015122618"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_grid_cell_example(spark):
    iy, ix = grid_cell(F.lit(51.5063), F.lit(-0.1271))
    row = spark.range(1).select(iy.alias("iy"), ix.alias("ix")).first()
    assert (row.iy, row.ix) == (74, 107)
    half = spark.range(1).select(grid_cell(F.lit(33.125), F.lit(-27.0))[0].alias("iy")).first()
    assert half.iy == 1


def test_mercator_example(spark):
    x, y = mercator_xy(F.lit(51.5063), F.lit(-0.1271))
    cy, cx, inside = mercator_cell(F.lit(51.5063), F.lit(-0.1271))
    row = spark.range(1).select(x.alias("x"), y.alias("y"), cy.alias("cy"), cx.alias("cx"), inside.alias("i")).first()
    assert abs(row.x - 2951340) < 5 and abs(row.y - 2778258) < 5
    assert (row.cy, row.cx, row.i) == (27, 29, True)
    out = spark.range(1).select(*mercator_cell(F.lit(32.9), F.lit(-27.1))).first()
    assert (out[0], out[1]) == (0, 0)
    assert map_shape(EUROPE) == (81, 79)


def test_approximate_location(spark):
    schema = "geo struct<lat:double,lon:double>, place array<array<struct<lat:double,lon:double>>>"
    ring = [(50.0, 0.0), (50.0, 2.0), (52.0, 2.0), (52.0, 0.0)]
    rows = [
        ((1.0, 2.0), None),
        (None, [ring]),
        ((None, 3.0), [ring + [ring[0]]]),
        (None, [[], ring]),
        (None, None),
        (None, [[(None, 1.0), (10.0, 20.0)]]),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [tuple(r) for r in df.select(approximate_location().alias("l")).select("l.*").collect()]
    assert got[0] == (1.0, 2.0, "point")
    assert got[1] == (51.0, 1.0, "place")
    assert got[2][2] == "place" and abs(got[2][0] - 50.8) < 1e-9 and abs(got[2][1] - 0.8) < 1e-9
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, None)
    assert got[5] == (10.0, 20.0, "place")


def test_grid_url(spark):
    url = spark.range(1).select(grid_url(F.lit(1451152800000)).alias("u")).first().u
    assert "file=gfs.t18z.pgrb2.0p25.f000" in url and url.endswith("dir=%2Fgfs.2015122618")
    assert "leftlon=-27&rightlon=45&toplat=73&bottomlat=33" in url
    west = spark.range(1).select(grid_url(F.lit(0), Box(33, -27.9, 73, 45)).alias("u")).first().u
    assert "leftlon=-27&" in west


def test_times_beyond_timestamps_give_null_cycles(spark):
    huge = 9_000_000_000_000_000_000
    row = spark.range(1).select(forecast_cycle(F.lit(huge)).alias("c"), cycle_key(F.lit(huge)).alias("k"),
                                cycle_number(F.lit(-huge)).alias("n")).first()
    assert row.c is None and row.k is None and row.n is None
