"""Strict text-to-number parsing as column expressions.

Legacy text exports are parsed with regular expressions and ``try_cast`` so a
bad field becomes a quarantined line instead of a failed job, and so no
per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Outer white space: space, tab, carriage return and line feed.
OUTER_SPACE = " \t\r\n"


def strip_outer(c: Column | str) -> Column:
    """Remove spaces, tabs, carriage returns and line feeds from both ends (no regex)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(OUTER_SPACE))


def to_int64(field: Column) -> Column:
    """The value of a base-10 integer text that fits 64 bits, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def is_int64(field: Column) -> Column:
    """True when the text is a base-10 integer (optional sign) that fits 64 bits."""
    return to_int64(field).isNotNull()


def to_decimal(field: Column) -> Column:
    """The value of a finite decimal text (sign, point, exponent allowed), else null."""
    value = field.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(field.rlike(DECIMAL_PATTERN) & finite, value)


def is_decimal(field: Column) -> Column:
    """True when the text is a finite decimal number."""
    return to_decimal(field).isNotNull()
