"""SQL statements of what some queries return, for cross-checking in DuckDB.

Each ``<query>.sql`` file in this folder states the result of the query of
that name over the raw tables, registered as views under their table names.
Emoticon tests appear as ``:positive_pattern``, ``:negative_pattern`` and
``:all_terms_pattern``; they are filled with regular expressions built from
the lexicon, so the lexicon is stated once. ``:query(name)`` stands for the
result of another statement.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

from skymood.functions.lexicon import ALL_TERMS, NEGATIVE_TERMS, POSITIVE_TERMS
from skymood.models.network import unpack
from skymood.plans.weather import LAYERS, fixed_network_weights

_HERE = Path(__file__).parent


def terms_regex(terms) -> str:
    """A regular expression (RE2 syntax) matching any term as a literal."""
    singles = sorted({t for t in terms if len(t) == 1})
    parts = ["[" + "".join(f"\\x{{{ord(t):X}}}" for t in singles) + "]"] if singles else []
    parts += [re.escape(t) for t in terms if len(t) != 1]
    return "|".join(parts)


PLACEHOLDERS = {
    ":positive_pattern": terms_regex(POSITIVE_TERMS),
    ":negative_pattern": terms_regex(NEGATIVE_TERMS),
    ":all_terms_pattern": terms_regex(ALL_TERMS),
}


def fill_placeholders(sql: str) -> str | None:
    """Replace the emoticon and stop-word placeholders of a statement.

    Spark's own stop words need a running session; without one a statement
    that uses them can't be stated, and the result is None.
    """
    sql = re.sub(r":query\((\w+)\)", lambda m: "(" + (_HERE / f"{m[1]}.sql").read_text().rstrip().rstrip(";") + ")", sql)
    for key, value in PLACEHOLDERS.items():
        sql = sql.replace(key, value)
    if ":stop_words" in sql:
        if SparkSession.getActiveSession() is None:
            return None
        words = StopWordsRemover.loadDefaultStopWords("english")
        sql = sql.replace(":stop_words", ", ".join("'" + w.replace("'", "''") + "'" for w in words))
    return sql


def fixed_network_sql() -> str:
    """The fixed 3-10-10-10-1 network over valid observations, one CTE per layer."""
    params = unpack(np.asarray(fixed_network_weights()), LAYERS)
    obs = (_HERE / "parse_observations.sql").read_text().strip()
    body = obs[len("WITH "):obs.rindex("SELECT * FROM valid")].rstrip().rstrip(",")
    ctes = [body, "a0 AS (SELECT temperature, pressure, humidity, (temperature - 250) / 60 AS u0, "
                  "(pressure - 95000) / 10000 AS u1, humidity / 100 AS u2 FROM valid)"]
    for layer, (w, b) in enumerate(params, start=1):
        units = []
        for j in range(len(b)):
            z = " + ".join([repr(float(b[j]))] + [f"({float(w[j, i])!r}) * u{i}" for i in range(w.shape[1])])
            units.append(f"1 / (1 + exp(-({z}))) AS u{j}")
        ctes.append(f"a{layer} AS (SELECT temperature, pressure, humidity, {', '.join(units)} FROM a{layer - 1})")
    return ("WITH " + ",\n".join(ctes) + f"\nSELECT temperature, pressure, humidity, u0 AS prediction "
            f"FROM a{len(params)}\n")


def statement_names() -> list[str]:
    """Queries that have a statement."""
    return sorted([*(p.stem for p in _HERE.glob("*.sql")), "predict_weather_sentiment"])


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every statement that can be stated now and
    the generated statement of the fixed network."""
    statements = {p.stem: fill_placeholders(p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
    statements["predict_weather_sentiment"] = fixed_network_sql()
    return {name: sql for name, sql in statements.items() if sql}
