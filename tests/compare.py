"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["post_feed", "emo_lines", "geo_lines", "corpus_lines", "happiness_points",
          "observations", "weather_grid"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in values)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
