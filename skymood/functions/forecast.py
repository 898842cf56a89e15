"""Addresses of the gridded forecast files a set of posts needs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skymood.functions.geo import EUROPE, Box
from skymood.functions.time import cycle_key

# Public 0.25-degree forecast filter service the weather files come from.
DEFAULT_FILTER_URL = "http://nomads.ncep.noaa.gov/cgi-bin/filter_gfs_0p25.pl"


def _edge(value: float) -> str:
    """Box edge truncated toward zero, as the filter service expects."""
    return str(int(math.trunc(value)))


def grid_url(ms: Column | str, box: Box = EUROPE, prefix: str = DEFAULT_FILTER_URL) -> Column:
    """URL of the hour-0 forecast file of the cycle containing the time, with
    surface and 2 m pressure, temperature and humidity over the box."""
    key = cycle_key(ms)
    hh, day = F.substring(key, 9, 2), F.substring(key, 1, 8)
    fixed = ("z.pgrb2.0p25.f000&lev_2_m_above_ground=on&lev_surface=on&var_PRES=on&var_TMP=on"
             f"&var_RH=on&subregion=&leftlon={_edge(box.west)}&rightlon={_edge(box.east)}"
             f"&toplat={_edge(box.north)}&bottomlat={_edge(box.south)}&dir=%2Fgfs.")
    return F.concat(F.lit(prefix + "?file=gfs.t"), hh, F.lit(fixed), day, hh)
