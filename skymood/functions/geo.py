"""Location expressions: approximate point, box test, grid and map cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """A latitude/longitude box, edges included."""

    south: float
    west: float
    north: float
    east: float


EUROPE = Box(south=33.0, west=-27.0, north=73.0, east=45.0)
WORLD = Box(south=-90.0, west=-180.0, north=90.0, east=180.0)

# Web-Mercator-like map used for the happiness map: sphere radius in metres
# and the true-scale latitude in degrees.
EARTH_RADIUS_M = 6370997.0
TRUE_SCALE_LAT_DEG = 9.0
CELL_M = 100000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def approximate_location(geo: Column | str = "geo", place: Column | str = "place") -> Column:
    """struct<lat, lon, located_by>: the exact point, else the mean of the
    vertices of the place's first ring (vertices with a null field skipped),
    else a null location."""
    g = _col(geo)
    ring = F.filter(F.try_element_at(_col(place), F.lit(1)),
                    lambda v: v.isNotNull() & v["lat"].isNotNull() & v["lon"].isNotNull())
    n = F.size(ring)
    lat_sum = F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + v["lat"])
    lon_sum = F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + v["lon"])
    has_point = g.isNotNull() & g["lat"].isNotNull() & g["lon"].isNotNull()
    has_ring = ring.isNotNull() & (n > 0)
    lat = F.when(has_point, g["lat"]).when(has_ring, lat_sum / n)
    lon = F.when(has_point, g["lon"]).when(has_ring, lon_sum / n)
    by = F.when(has_point, F.lit("point")).when(has_ring, F.lit("place"))
    return F.struct(lat.alias("lat"), lon.alias("lon"), by.alias("located_by"))


def in_box(lat: Column | str, lon: Column | str, box: Box = EUROPE) -> Column:
    """Inclusive box test; a null coordinate gives False."""
    la, lo = _col(lat), _col(lon)
    return F.coalesce(la.between(box.south, box.north) & lo.between(box.west, box.east), F.lit(False))


def grid_index(value: Column | str, origin: float, step: float) -> Column:
    """Index of the nearest grid line; halves go to the higher index."""
    return F.floor((_col(value) - F.lit(origin)) / F.lit(step) + F.lit(0.5)).try_cast("int")


def grid_cell(lat: Column | str, lon: Column | str, origin: tuple[float, float] = (33.0, -27.0),
              step: float = 0.25) -> tuple[Column, Column]:
    """(iy, ix) of the nearest point of a regular grid."""
    return grid_index(lat, origin[0], step), grid_index(lon, origin[1], step)


def _mercator_m(lat_rad: Column) -> Column:
    return F.log(F.tan(F.lit(math.pi / 4) + lat_rad / 2))


def mercator_xy(lat: Column | str, lon: Column | str, box: Box = EUROPE) -> tuple[Column, Column]:
    """Mercator metres (x, y) from the box's south-west corner."""
    k = EARTH_RADIUS_M * math.cos(math.radians(TRUE_SCALE_LAT_DEG))
    x = F.lit(k) * F.radians(_col(lon) - F.lit(box.west))
    south = _mercator_m_value(box.south)
    y = F.lit(k) * (_mercator_m(F.radians(_col(lat))) - F.lit(south))
    return x, y


def _mercator_m_value(lat_deg: float) -> float:
    return math.log(math.tan(math.pi / 4 + math.radians(lat_deg) / 2))


def map_shape(box: Box = EUROPE, cell_m: float = CELL_M) -> tuple[int, int]:
    """(rows, columns) of whole cells covering the box; partial edges dropped."""
    k = EARTH_RADIUS_M * math.cos(math.radians(TRUE_SCALE_LAT_DEG))
    width = k * math.radians(box.east - box.west)
    height = k * (_mercator_m_value(box.north) - _mercator_m_value(box.south))
    return int(height // cell_m), int(width // cell_m)


def mercator_cell(lat: Column | str, lon: Column | str, box: Box = EUROPE,
                  cell_m: float = CELL_M) -> tuple[Column, Column, Column]:
    """(cell_y, cell_x, in_map): cells truncate toward zero, so points just west
    or south of the box land in cell 0; in_map keeps whole cells only."""
    x, y = mercator_xy(lat, lon, box)
    cy = (y / F.lit(cell_m)).try_cast("int")
    cx = (x / F.lit(cell_m)).try_cast("int")
    rows, cols = map_shape(box, cell_m)
    inside = cx.between(0, cols - 1) & cy.between(0, rows - 1)
    return cy, cx, F.coalesce(inside, F.lit(False))


def valid_latitude(lat: Column | str) -> Column:
    """Latitude strictly inside (-90, 90), where the Mercator map is defined."""
    return (_col(lat) > -90) & (_col(lat) < 90)


def encode_geo_line(lat: Column | str, lon: Column | str, ms: Column | str, text: Column | str) -> Column:
    """The collected located line ``lat,lon,created_ms,text``; null when any
    part is null (``concat_ws`` would silently skip it)."""
    parts = [_col(lat).cast("string"), _col(lon).cast("string"), _col(ms).cast("string"), _col(text)]
    complete = _col(lat).isNotNull() & _col(lon).isNotNull() & _col(ms).isNotNull() & _col(text).isNotNull()
    return F.when(complete, F.concat_ws(",", *parts))
