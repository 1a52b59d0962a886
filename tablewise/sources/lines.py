"""Parsers for the legacy line-oriented exports.

Each parser turns a ``(line_no, line)`` table into typed rows plus a
quarantine of the lines it could not read, in one pass of column expressions
(split, regex tests, ``try_cast``).  No line is dropped silently: every input
line is either a parsed row, a quarantined line, or (for the flower files) a
recognised header.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.text import strip_outer, to_decimal, to_int64


class Parsed(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame
    checked: DataFrame


def _split(checked: DataFrame, row_cols: list[str]) -> Parsed:
    rows = checked.where(F.col("reason").isNull()).select(*row_cols)
    quarantine = checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return Parsed(rows, quarantine, checked)


def also_required(parsed: Parsed, valid: Column, reason: str) -> Parsed:
    """``parsed`` with rows that are not ``valid`` moved to the quarantine, with their line and ``reason``."""
    failed = F.when(~valid, F.lit(reason))
    return _split(parsed.checked.withColumn("reason", F.coalesce("reason", failed)), parsed.rows.columns)


def write_parsed(parsed: Parsed, path: str, mode: str = "errorifexists") -> Parsed:
    """Write parsed rows and quarantined lines in one pass; return both read back.

    Every line is parsed once, in one projection: the checked lines are
    written partitioned by status (``path/status=valid`` and
    ``path/status=quarantine``), so no filter re-evaluates the parse.
    ``mode`` is "errorifexists" for job outputs; a micro-batch replaying its
    own folder passes "overwrite".
    """
    spark = parsed.checked.sparkSession
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    parsed.checked.withColumn("status", status).write.mode(mode).partitionBy("status").parquet(path)

    def part(name: str, like: DataFrame) -> DataFrame:
        try:
            return spark.read.schema(parsed.checked.schema).parquet(f"{path}/status={name}").select(*like.columns)
        except AnalysisException:
            return spark.createDataFrame([], like.schema)

    return Parsed(part("valid", parsed.rows), part("quarantine", parsed.quarantine), parsed.checked)


def _fields(line_col: str = "line", limit: int = -1):
    """The stripped line split on ','; with ``limit`` the last part keeps the rest unsplit."""
    return F.split(strip_outer(line_col), ",", limit)


def _field(parts, i: int):
    return strip_outer(F.get(parts, i))


def parse_rating_lines(lines: DataFrame) -> Parsed:
    """``user,profile,rating[,anything...]`` lines into typed ratings.

    A line is valid when it has at least three comma-separated fields, the
    first two are 64-bit integers and the third is a finite decimal number
    (``7`` and ``7.0`` both read as 7.0).  Fields after the third are ignored
    and never split, however long.
    """
    parts = _fields(limit=4)
    staged = lines.select(
        "line_no",
        "line",
        F.size(parts).alias("_n"),
        to_int64(_field(parts, 0)).alias("user_id"),
        to_int64(_field(parts, 1)).alias("profile_id"),
        to_decimal(_field(parts, 2)).alias("rating"),
    )
    reason = (
        F.when(F.col("_n") < 3, F.lit("fewer than three fields"))
        .when(F.col("user_id").isNull(), F.lit("user id is not a 64-bit integer"))
        .when(F.col("profile_id").isNull(), F.lit("profile id is not a 64-bit integer"))
        .when(F.col("rating").isNull(), F.lit("rating is not a finite number"))
    )
    checked = staged.select("line_no", "line", "user_id", "profile_id", "rating", reason.alias("reason"))
    return _split(checked, ["line_no", "user_id", "profile_id", "rating"])


def parse_member_lines(lines: DataFrame) -> Parsed:
    """``member_id,gender[,...]`` lines into ``(line_no, member_id, gender)``.

    Gender keeps its case and inner text; only outer white space goes, so an
    empty field gives the empty string.  Headers, blank lines and ids with
    text are quarantined.
    """
    parts = _fields(limit=3)
    staged = lines.select(
        "line_no",
        "line",
        F.size(parts).alias("_n"),
        to_int64(_field(parts, 0)).alias("member_id"),
        _field(parts, 1).alias("gender"),
    )
    reason = F.when(F.col("_n") < 2, F.lit("fewer than two fields")).when(
        F.col("member_id").isNull(), F.lit("member id is not a 64-bit integer")
    )
    checked = staged.select("line_no", "line", "member_id", "gender", reason.alias("reason"))
    return _split(checked, ["line_no", "member_id", "gender"])


def latest_per_member(member_rows: DataFrame) -> DataFrame:
    """Keep each member's line with the highest line_no (later lines supersede).

    One hash aggregation with map-side partial aggregation; a member's lines
    never need to meet in one task before being reduced.
    """
    return (
        member_rows.groupBy("member_id")
        .agg(F.max(F.struct("line_no", "gender")).alias("_w"))
        .select("member_id", F.col("_w.gender").alias("gender"), F.col("_w.line_no").alias("line_no"))
    )


HEADER_MARKER = "sepallength"


def parse_flower_lines(lines: DataFrame, marker: str = HEADER_MARKER) -> tuple[Parsed, DataFrame]:
    """Measurement lines into numeric points; returns (parsed, headers).

    Any line containing ``marker`` (case-sensitive) is a header and is set
    aside.  Other lines are split on ``,``; every field but the last is a
    value and the last (the kind) is discarded.  A line is valid when it has
    at least two fields and every value is a finite decimal number.
    """
    is_header = F.coalesce(F.col("line").contains(marker), F.lit(False))
    headers = lines.where(is_header).select("line_no", "line")
    body = lines.where(~is_header)
    parts = _fields()
    values = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    staged = body.select(
        "line_no",
        "line",
        F.size(parts).alias("_n"),
        F.transform(values, lambda v: to_decimal(strip_outer(v))).alias("point"),
    )
    reason = F.when(F.col("_n") < 2, F.lit("fewer than two fields")).when(
        ~F.forall("point", lambda v: v.isNotNull()), F.lit("a value is not a finite number")
    )
    checked = staged.select("line_no", "line", "point", reason.alias("reason"))
    return _split(checked, ["line_no", "point"]), headers
