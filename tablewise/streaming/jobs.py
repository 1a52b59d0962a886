"""Streaming feed jobs: rating merge, daily activity, text ingest, member
lookup and churn scoring.

Each function takes ``(spark, source)`` and returns the final table as a
DataFrame.  ``source`` is the folder holding the table's Parquet file, or a
folder of Parquet part files that keeps receiving new files.  ``out_dir``
(default: a new folder under the session's checkpoint folder) holds the
checkpoint and the outputs; running again with the same ``out_dir`` resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.validate import validate_subscribers
from tablewise.plans import churn
from tablewise.plans.ratings import merge_current
from tablewise.session import run_dir
from tablewise.sources.lines import parse_member_lines, parse_rating_lines, write_parsed
from tablewise.sources.tables import read_table_stream
from tablewise.streaming.common import batch_path, read_batches, run_to_completion, write_batch

# ---------------------------------------------------------------------------
# Current ratings

_CURRENT_PARTIAL = "user_id bigint, profile_id bigint, _w struct<rated_at: timestamp, rating: double>, n_events bigint"


def ratings_stream_upsert(spark: SparkSession, source: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Current rating per (user_id, profile_id) from the ratings feed read as a stream.

    Each micro-batch is reduced to its partial state per pair (latest
    (rated_at, rating) and event count) and written under its batch id; the
    current table merges the partial states, so a late row never replaces a
    newer rating and a replayed batch replaces its own partial state.
    """
    out = out_dir or run_dir(spark, "ratings_stream_upsert")
    stream = read_table_stream(spark, source, "profile_ratings", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
        partial = rows.groupBy("user_id", "profile_id").agg(
            F.max(F.struct("rated_at", "rating")).alias("_w"), F.count(F.lit(1)).alias("n_events")
        )
        write_batch(partial, out, "partials", batch_id)

    run_to_completion(stream, handle, f"{out}/_checkpoint")
    return merge_current(read_batches(spark, out, "partials", _CURRENT_PARTIAL))


# ---------------------------------------------------------------------------
# Daily activity

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))

#: Parts that a month's rows are dealt into for writing, so that no task sorts a whole month.
MONTH_PARTS = 32

_DAY_USER = "day date, user_id bigint, n bigint, s double, c bigint, month_key string"


def _daily(day_user: DataFrame) -> DataFrame:
    per_user = day_user.groupBy("day", "user_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c"))
    return per_user.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_raters"),
        F.try_divide(F.sum("s"), F.sum("c").cast("double")).alias("avg_rating"),
    )


def ratings_daily_stream_counts(spark: SparkSession, source: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC day: rows, distinct raters and mean rating, maintained from the feed as a stream.

    A micro-batch writes its per-(day, user) partial counts under its batch
    id, then rewrites the daily rows of just the months it touched (late rows
    update old days).  Distinct raters stay exact because the partials keep
    the (day, user) grain.
    """
    out = out_dir or run_dir(spark, "ratings_daily_stream_counts")
    stream = read_table_stream(spark, source, "profile_ratings", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("rated_at").isNotNull()).withColumn("day", utc_day("rated_at"))
        partial = rows.groupBy("day", "user_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("c")
        ).withColumn("month_key", F.date_format("day", "yyyy-MM"))
        # Partitioned by month: late rows reach back days, so a batch touches one or two months.
        dealt = partial.repartition("month_key", F.pmod(F.xxhash64("user_id"), F.lit(MONTH_PARTS)))
        write_batch(dealt, out, "day_user", batch_id, partition_by="month_key")
        # Months are bounded by the calendar, so the touched list is small.
        touched = [r["month_key"] for r in partial.select("month_key").distinct().collect()]
        if touched:
            # Partition pruning: only the touched months' partials are read and rewritten.
            affected = read_batches(spark, out, "day_user", _DAY_USER).where(F.col("month_key").isin(touched))
            (
                _daily(affected).withColumn("month_key", F.date_format("day", "yyyy-MM"))
                .repartition("month_key")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("month_key").parquet(f"{out}/daily")
            )

    run_to_completion(stream, handle, f"{out}/_checkpoint")
    return _daily(read_batches(spark, out, "day_user", _DAY_USER))


def daily_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained daily table written by :func:`ratings_daily_stream_counts`."""
    return spark.read.parquet(f"{out_dir}/daily").select("day", "n_ratings", "n_raters", "avg_rating")


# ---------------------------------------------------------------------------
# Text ingest

_RATING_LINES = (
    "line_no bigint, line string, user_id bigint, profile_id bigint, rating double, reason string, status string"
)


def rating_lines_stream_ingest(spark: SparkSession, source: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed ratings parsed from the text export read as a stream, each line exactly once."""
    out = out_dir or run_dir(spark, "rating_lines_stream_ingest")
    stream = read_table_stream(spark, source, "rating_lines", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Each line is parsed once; rows and quarantine land in status folders of the batch.
        write_parsed(parse_rating_lines(batch), batch_path(out, "lines", batch_id), mode="overwrite")

    run_to_completion(stream, handle, f"{out}/_checkpoint")
    checked = read_batches(spark, out, "lines", _RATING_LINES)
    return checked.where(F.col("status") == "valid").select("line_no", "user_id", "profile_id", "rating")


def rating_lines_stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines written by :func:`rating_lines_stream_ingest` in ``out_dir``."""
    checked = read_batches(spark, out_dir, "lines", _RATING_LINES)
    return checked.where(F.col("status") == "quarantine").select("line_no", "line", "reason")


# ---------------------------------------------------------------------------
# Member lookup

_MEMBER_PARTIAL = "member_id bigint, _w struct<line_no: bigint, gender: string>"


def member_gender_stream_upsert(spark: SparkSession, source: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest gender per member from the member export read as a stream.

    Each micro-batch keeps its own latest line per member (partial state,
    keyed on member_id); merging keeps the highest line_no, so a line that
    arrives after a later one never replaces it.
    """
    out = out_dir or run_dir(spark, "member_gender_stream_upsert")
    stream = read_table_stream(spark, source, "member_lines", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_member_lines(batch)
        partial = parsed.rows.groupBy("member_id").agg(F.max(F.struct("line_no", "gender")).alias("_w"))
        write_batch(partial, out, "partials", batch_id)
        write_batch(parsed.quarantine, out, "quarantine", batch_id)

    run_to_completion(stream, handle, f"{out}/_checkpoint")
    merged = read_batches(spark, out, "partials", _MEMBER_PARTIAL).groupBy("member_id").agg(F.max("_w").alias("_w"))
    return merged.select("member_id", F.col("_w.gender").alias("gender"), F.col("_w.line_no").alias("line_no"))


# ---------------------------------------------------------------------------
# Churn scoring

_SCORES = "subscriber_id bigint, batch string, prediction double"


def train_churn_model(spark: SparkSession, tables_dir: str, path: str) -> str:
    """Fit the churn tree on all prepared main rows and save it at ``path``."""
    rows = churn.labeled_examples(churn._model_rows(spark, tables_dir))
    model = churn.fit_churn_tree(rows.where(F.col("batch") == "main"))
    model.write().save(path)
    return path


def _load_or_train(spark: SparkSession, path: str, tables_dir: str) -> DecisionTreeClassificationModel:
    """The model saved at ``path``; trained and saved there first when none exists.

    A restarted stream finds the model of its first run and keeps scoring
    with it.
    """
    try:
        return DecisionTreeClassificationModel.load(path)
    except Exception:
        train_churn_model(spark, tables_dir, path)
        return DecisionTreeClassificationModel.load(path)


def churn_stream_scoring(spark: SparkSession, source: str, out_dir: str | None = None,
                         model_path: str | None = None, tables_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Score subscriber records as they arrive with a saved churn tree, each subscriber once.

    The model at ``model_path`` is loaded; without a path, the model saved in
    ``out_dir`` by an earlier run is loaded, or one is trained from
    ``tables_dir`` (or the source) and saved there.  Repeated deliveries are
    dropped by a streaming de-duplication on subscriber_id whose state lives
    in the checkpoint; invalid rows go to a quarantine.
    """
    out = out_dir or run_dir(spark, "churn_stream_scoring")
    if model_path:
        model = DecisionTreeClassificationModel.load(model_path)
    else:
        model = _load_or_train(spark, f"{out}/model", tables_dir or source)
    stream = read_table_stream(spark, source, "subscribers", max_files_per_trigger).dropDuplicates(["subscriber_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_subscribers(batch)
        write_batch(checked.quarantine, out, "quarantine", batch_id)
        rows = churn.labeled_examples(churn.model_table(checked.valid))
        scored = churn.score(model, rows).select("subscriber_id", "batch", "prediction")
        write_batch(scored, out, "predictions", batch_id)

    run_to_completion(stream, handle, f"{out}/_checkpoint")
    return read_batches(spark, out, "predictions", _SCORES).drop("batch_id")


__all__ = [
    "churn_stream_scoring",
    "daily_table",
    "member_gender_stream_upsert",
    "rating_lines_stream_ingest",
    "rating_lines_stream_quarantine",
    "ratings_daily_stream_counts",
    "ratings_stream_upsert",
    "train_churn_model",
]
