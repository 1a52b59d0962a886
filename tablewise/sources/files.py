"""Import raw delimited and text files into the table layout the jobs read.

The original inputs of these workloads are files: a semicolon-separated wine
CSV, comma-separated churn CSVs (an 80% file for training and a 20% file held
out), and headerless text files of ratings, member genders and flower
measurements.  :func:`import_files` turns any of them into
``<out_dir>/<table>.parquet`` with the typed schemas of
:mod:`tablewise.sources.tables`, so every job runs on them unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.sources.tables import SCHEMAS, check_schema, table_path


def snake_case(name: str) -> str:
    """'Total day minutes' -> 'total_day_minutes', 'pH' -> 'ph'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
             schema: str | None = None) -> DataFrame:
    """Read delimited text with a header; column names become snake_case.

    With ``schema`` the types are fixed (one pass); without it Spark infers
    them, which costs an extra pass over the file.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.toDF(*[snake_case(c) for c in df.columns])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines as ``(line_no, line)``; line_no increases with the position in the file.

    Numbers come from ``monotonically_increasing_id``: unique and increasing
    in file order within one file (splits are read in offset order), not
    consecutive.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def _typed(df: DataFrame, table: str) -> DataFrame:
    return check_schema(
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields]), SCHEMAS[table], table
    )


def churn_from_csv(spark: SparkSession, main_path: str, final_path: str | None = None) -> DataFrame:
    """The churn CSVs as a ``subscribers`` table: batch 'main' and 'final', ids assigned.

    Flag columns keep their text; the churn label reads True/False or
    true/false.
    """
    parts = [("main", main_path)] + ([("final", final_path)] if final_path else [])
    frames = []
    for batch, path in parts:
        df = read_csv(spark, path, sep=",", header=True)
        frames.append(df.withColumn("batch", F.lit(batch)).withColumn("_file", F.lit(len(frames))))
    data = frames[0]
    for f in frames[1:]:
        data = data.unionByName(f, allowMissingColumns=True)
    churn = F.lower(F.trim(F.col("churn").cast("string")))
    data = data.withColumn("churn", F.when(churn == "true", True).when(churn == "false", False))
    data = data.withColumn(
        "subscriber_id", (F.col("_file").cast("bigint") * F.lit(1 << 40)) + F.monotonically_increasing_id()
    )
    return _typed(data, "subscribers")


def wine_from_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The wine CSV as a ``wine_samples`` table with sample ids assigned."""
    df = read_csv(spark, path, sep=sep, header=True)
    return _typed(df.withColumn("sample_id", F.monotonically_increasing_id()), "wine_samples")


def import_files(spark: SparkSession, out_dir: str, *, churn_main: str | None = None,
                 churn_final: str | None = None, wine: str | None = None, ratings: str | None = None,
                 members: str | None = None, flowers: str | None = None) -> list[str]:
    """Write each given raw file as its table under ``out_dir``; returns the tables written.

    An existing table at the target is never replaced; the write fails instead.
    """
    written = []

    def save(df: DataFrame, table: str) -> None:
        df.write.mode("errorifexists").parquet(table_path(out_dir, table))
        written.append(table)

    if churn_main:
        save(churn_from_csv(spark, churn_main, churn_final), "subscribers")
    if wine:
        save(wine_from_csv(spark, wine), "wine_samples")
    for table, path in (("rating_lines", ratings), ("member_lines", members), ("flower_lines", flowers)):
        if path:
            save(read_lines(spark, path), table)
    return written
