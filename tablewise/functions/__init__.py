"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tablewise.functions.hashing import uniform, uniform_bucket
from tablewise.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_decimal,
    is_int64,
    strip_outer,
    to_decimal,
    to_int64,
)
from tablewise.functions.vectors import dot, literal_vector, squared_distance

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "dot",
    "is_decimal",
    "is_int64",
    "literal_vector",
    "squared_distance",
    "strip_outer",
    "to_decimal",
    "to_int64",
    "uniform",
    "uniform_bucket",
]
