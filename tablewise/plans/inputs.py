"""Data-quality report over the raw input tables, run before any job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablewise.operators.profile import duplicate_summary
from tablewise.sources.tables import read_table

RAW_TABLES = (
    "profile_ratings",
    "rating_lines",
    "member_lines",
    "match_requests",
    "subscribers",
    "wine_samples",
    "flower_lines",
)


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, repeated rows and rows with a null, per raw table."""
    parts = [duplicate_summary(read_table(spark, tables_dir, name), name) for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)
