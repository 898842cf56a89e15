"""Forecast-cycle arithmetic on epoch milliseconds, independent of the session time zone.

Weather forecasts run every six hours (00, 06, 12 and 18 h UTC). A post belongs
to the cycle that contains its creation time; negative times floor downward.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CYCLE_MS = 6 * 3600 * 1000
DAY_MS = 24 * 3600 * 1000
# Spark timestamps count microseconds in a 64-bit integer; times beyond this
# many milliseconds from the epoch have no timestamp, and their cycle is null.
MAX_ABS_MS = (2 ** 63 - 1) // 1000 - DAY_MS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cycle_index(ms: Column | str) -> Column:
    """Number of whole 6-hour cycles since the epoch (floored), as bigint."""
    m = F.when(in_range(ms), _col(ms))
    return ((m - F.pmod(m, F.lit(CYCLE_MS))) / F.lit(CYCLE_MS)).cast("bigint")


def cycle_start_ms(ms: Column | str) -> Column:
    """Epoch milliseconds of the start of the cycle containing the time."""
    m = F.when(in_range(ms), _col(ms))
    return m - F.pmod(m, F.lit(CYCLE_MS))


def in_range(ms: Column | str) -> Column:
    """True for epoch milliseconds that a Spark timestamp can hold."""
    return _col(ms).between(-MAX_ABS_MS, MAX_ABS_MS)


def forecast_cycle(ms: Column | str) -> Column:
    """Cycle containing the time, as a timestamp (an instant, so zone-free)."""
    return F.when(in_range(ms), F.timestamp_millis(cycle_start_ms(ms)))


def _utc_date(ms: Column) -> Column:
    return F.date_from_unix_date((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS))


def cycle_number(ms: Column | str) -> Column:
    """Cycle as the number yyyyMMddHH in UTC, for example 2015122618."""
    start = F.when(in_range(ms), cycle_start_ms(ms))
    day = _utc_date(start)
    hour = (F.pmod(start, F.lit(DAY_MS)) / F.lit(3600 * 1000)).cast("bigint")
    return (F.year(day).cast("bigint") * 1000000 + F.month(day) * 10000
            + F.dayofmonth(day) * 100 + hour).cast("bigint")


def cycle_key(ms: Column | str) -> Column:
    """Cycle as text yyyyMMddHH in UTC."""
    return F.lpad(cycle_number(ms).cast("string"), 10, "0")


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (truncating sub-millisecond parts)."""
    return F.unix_millis(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return _utc_date(epoch_ms(ts))
