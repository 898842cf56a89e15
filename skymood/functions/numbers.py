"""Strict number parsing for the text formats the collectors write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent; blanks (chars <= U+0020) around it.
DECIMAL = "^[\\x00-\\x20]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?[\\x00-\\x20]*$"
# A base-10 integer with an optional sign and nothing around it.
INTEGER = "^[+-]?[0-9]+$"
EDGE_BLANKS = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """The number as a finite double, or null when the text is not one."""
    t = _col(text)
    value = F.regexp_replace(t, EDGE_BLANKS, "").try_cast("double")
    ok = t.rlike(DECIMAL) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def parse_integer(text: Column | str) -> Column:
    """The number as a bigint, or null when it is not a base-10 integer in range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER), t.try_cast("bigint"))


def is_decimal(text: Column | str) -> Column:
    """True when the text is a finite decimal number."""
    return F.coalesce(parse_decimal(text).isNotNull(), F.lit(False))


def is_integer(text: Column | str) -> Column:
    """True when the text is a base-10 integer that fits in a bigint."""
    return F.coalesce(parse_integer(text).isNotNull(), F.lit(False))
