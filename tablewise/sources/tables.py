"""Typed access to the raw input tables (one Parquet dataset per table).

Every job reads its inputs through :func:`read_table`, which checks the
stored schema against the expected one before any work is planned, so a feed
that changed shape fails fast with a message naming the column.  Reads are
lazy: Catalyst pushes filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "profile_ratings": _schema(
        ("user_id", LongType()),
        ("profile_id", LongType()),
        ("rating", DoubleType()),
        ("rated_at", TimestampType()),
    ),
    "rating_lines": _schema(("line_no", LongType()), ("line", StringType())),
    "member_lines": _schema(("line_no", LongType()), ("line", StringType())),
    "flower_lines": _schema(("line_no", LongType()), ("line", StringType())),
    "match_requests": _schema(
        ("request_id", LongType()),
        ("member_id", LongType()),
        ("wanted_gender", StringType()),
        ("requested_at", TimestampType()),
    ),
    "subscribers": _schema(
        ("subscriber_id", LongType()),
        ("batch", StringType()),
        ("state", StringType()),
        ("area_code", IntegerType()),
        ("account_length", IntegerType()),
        ("international_plan", StringType()),
        ("voice_mail_plan", StringType()),
        ("number_vmail_messages", IntegerType()),
        ("total_day_minutes", DoubleType()),
        ("total_day_calls", IntegerType()),
        ("total_day_charge", DoubleType()),
        ("total_eve_minutes", DoubleType()),
        ("total_eve_calls", IntegerType()),
        ("total_eve_charge", DoubleType()),
        ("total_night_minutes", DoubleType()),
        ("total_night_calls", IntegerType()),
        ("total_night_charge", DoubleType()),
        ("total_intl_minutes", DoubleType()),
        ("total_intl_calls", IntegerType()),
        ("total_intl_charge", DoubleType()),
        ("customer_service_calls", IntegerType()),
        ("churn", BooleanType()),
    ),
    "wine_samples": _schema(
        ("sample_id", LongType()),
        ("fixed_acidity", DoubleType()),
        ("volatile_acidity", DoubleType()),
        ("citric_acid", DoubleType()),
        ("residual_sugar", DoubleType()),
        ("chlorides", DoubleType()),
        ("free_sulfur_dioxide", DoubleType()),
        ("total_sulfur_dioxide", DoubleType()),
        ("density", DoubleType()),
        ("ph", DoubleType()),
        ("sulphates", DoubleType()),
        ("alcohol", DoubleType()),
        ("quality", IntegerType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: StructType, name: str = "table") -> DataFrame:
    """Fail with a readable message unless ``df`` has the expected columns and types."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any storage that Spark can read."""
    try:
        spark.read.schema("value int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` and check its schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, SCHEMAS[name], name)


def read_table_stream(
    spark: SparkSession,
    source: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream with its fixed schema.

    ``source`` is either the folder holding ``name.parquet`` (one file or a
    folder of files, as for the batch tables), or a folder that keeps receiving
    new Parquet files under any names.  File streams need a fixed schema;
    inference is off by design.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # As a glob pattern, the path stands for a single file as well as for a folder.
    table = path_exists(spark, table_path(source, name))
    return reader.parquet(f"{source.rstrip('/')}/{{{name}}}.parquet" if table else source)
