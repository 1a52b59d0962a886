"""Row validation with a quarantine.

A validator returns the distinct valid rows and the distinct invalid rows
with a reason naming the first failing column in table order.  Both sides
come from one ``distinct`` (a single shuffle) and one predicate evaluation;
``valid + quarantined == distinct input`` holds by construction.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.text import strip_outer

SUBSCRIBER_FLAGS = ("international_plan", "voice_mail_plan")
# Columns that count minutes, calls, charges, messages or days, and so must be >= 0.
SUBSCRIBER_NON_NEGATIVE = (
    "account_length",
    "number_vmail_messages",
    "total_day_minutes",
    "total_day_calls",
    "total_day_charge",
    "total_eve_minutes",
    "total_eve_calls",
    "total_eve_charge",
    "total_night_minutes",
    "total_night_calls",
    "total_night_charge",
    "total_intl_minutes",
    "total_intl_calls",
    "total_intl_charge",
    "customer_service_calls",
)
WINE_MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)


class Validated(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame
    checked: DataFrame


def write_validated(v: Validated, path: str) -> Validated:
    """Write valid and quarantined rows in one pass and return both read back.

    The checked rows are written once, partitioned by status, so the
    de-duplication shuffle runs once; ``path/status=valid`` holds the valid
    table and ``path/status=quarantine`` the quarantine with its reasons.
    """
    spark = v.checked.sparkSession
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    v.checked.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(path)

    def part(name: str, like: DataFrame) -> DataFrame:
        try:
            return spark.read.schema(v.checked.schema).parquet(f"{path}/status={name}").select(*like.columns)
        except AnalysisException:
            return spark.createDataFrame([], like.schema)

    return Validated(part("valid", v.valid), part("quarantine", v.quarantine), v.checked)


def normalized_flag(c: str) -> Column:
    """'yes'/'no' in any case with outer white space removed; null otherwise."""
    v = F.lower(strip_outer(c))
    return F.when(v == "yes", F.lit("Yes")).when(v == "no", F.lit("No"))


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The message of the first failing check in list order, or null."""
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(msg)) for msg, ok in checks])


def validate_subscribers(subscribers: DataFrame) -> Validated:
    """Distinct subscriber rows split into modelling-ready rows and a quarantine.

    Valid: no null column, both plan flags read 'yes' or 'no' ignoring case
    and outer white space, and every count, minute and charge is >= 0.  Valid
    rows have the flags rewritten as 'Yes'/'No'; other values are unchanged.
    """
    columns = subscribers.columns
    checks: list[tuple[str, Column]] = []
    for c in columns:
        checks.append((f"{c} is null", F.col(c).isNotNull()))
        if c in SUBSCRIBER_FLAGS:
            checks.append((f"{c} is not yes or no", normalized_flag(c).isNotNull()))
        if c in SUBSCRIBER_NON_NEGATIVE:
            checks.append((f"{c} is negative", F.col(c) >= 0))
    staged = subscribers.distinct().withColumn("reason", _first_failure(checks))
    # Valid rows carry the normalised flags; quarantined rows keep what was stored.
    checked = staged.select(
        *[
            F.when(F.col("reason").isNull(), normalized_flag(c)).otherwise(F.col(c)).alias(c)
            if c in SUBSCRIBER_FLAGS else F.col(c)
            for c in columns
        ],
        "reason",
    )
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    quarantine = checked.where(F.col("reason").isNotNull())
    return Validated(valid, quarantine, checked)


def validate_wine(samples: DataFrame) -> Validated:
    """Distinct wine analyses split into complete rows and a quarantine.

    Valid: all eleven measurements and the quality score are present.  Rows
    that repeat every value under another sample_id are separate analyses and
    are kept.  No range checks.
    """
    required = [*WINE_MEASUREMENTS, "quality"]
    checks = [(f"{c} is null", F.col(c).isNotNull()) for c in samples.columns if c in required]
    checked = samples.distinct().withColumn("reason", _first_failure(checks))
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    quarantine = checked.where(F.col("reason").isNotNull())
    return Validated(valid, quarantine, checked)
