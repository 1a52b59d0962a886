"""Streaming jobs: restarts from the checkpoint lose and repeat nothing, and the
final tables equal the batch jobs on the whole table."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tablewise.plans import churn, ratings
from tablewise.streaming import jobs
from tablewise.streaming.jobs import daily_table


def _stage(spark, tables_dir: str, table: str, scratch: str, parts: int = 4) -> tuple[str, list[str]]:
    """Split a table into part files (shuffled order) and return the parts and an empty source folder."""
    full = os.path.join(scratch, f"{table}_parts")
    spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet")).repartition(parts).write.parquet(full)
    files = sorted(f for f in os.listdir(full) if f.endswith(".parquet"))
    source = os.path.join(scratch, f"{table}_source")
    os.makedirs(source)
    return source, [os.path.join(full, f) for f in files]


def _deliver(files: list[str], source: str, start: int, stop: int) -> None:
    for i, f in enumerate(files[start:stop], start=start):
        shutil.copy(f, os.path.join(source, f"part-{i:05d}.parquet"))


def _same(a, b) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ratings_upsert_stream_restart(spark, sf001, scratch):
    source, files = _stage(spark, sf001, "profile_ratings", scratch)
    out = os.path.join(scratch, "upsert")
    _deliver(files, source, 0, 2)
    jobs.ratings_stream_upsert(spark, source, out, max_files_per_trigger=1)
    _deliver(files, source, 2, len(files))
    # Re-delivering an already read file under its old name is ignored by the file source.
    result = jobs.ratings_stream_upsert(spark, source, out, max_files_per_trigger=1)
    _same(result, ratings.ratings_upsert(spark, sf001))


def test_daily_counts_stream_restart(spark, sf001, scratch):
    source, files = _stage(spark, sf001, "profile_ratings", scratch)
    out = os.path.join(scratch, "daily")
    _deliver(files, source, 0, 1)
    jobs.ratings_daily_stream_counts(spark, source, out, max_files_per_trigger=1)
    _deliver(files, source, 1, len(files))
    result = jobs.ratings_daily_stream_counts(spark, source, out, max_files_per_trigger=2)
    rows = ratings.profile_ratings(spark, sf001).where(F.col("rated_at").isNotNull())
    expected = rows.groupBy(jobs.utc_day("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_raters"),
        F.avg("rating").alias("avg_rating"),
    )
    got = {r["day"]: r for r in result.collect()}
    maintained = {r["day"]: r for r in daily_table(spark, out).collect()}
    for r in expected.collect():
        for table in (got, maintained):
            g = table[r["day"]]
            assert (g["n_ratings"], g["n_raters"]) == (r["n_ratings"], r["n_raters"])
            assert abs(g["avg_rating"] - r["avg_rating"]) < 1e-9
    assert len(got) == len(maintained) == expected.count()


def test_daily_counts_spread_a_month(spark, scratch):
    rows = spark.range(2000).selectExpr("id AS user_id", "id % 9 AS profile_id", "double(id % 10) AS rating", "timestamp_seconds(1767300000 + id) AS rated_at")
    rows.write.parquet(f"{scratch}/profile_ratings.parquet")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert [row["n_raters"] for row in jobs.ratings_daily_stream_counts(spark, scratch, f"{scratch}/out").collect()] == [2000]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    month = spark.read.parquet(f"{scratch}/out/day_user").where("month_key = '2026-01'")
    assert month.select(F.input_file_name()).distinct().count() > 1


def test_rating_lines_stream_exactly_once(spark, sf001, scratch):
    source, files = _stage(spark, sf001, "rating_lines", scratch, parts=3)
    out = os.path.join(scratch, "lines")
    _deliver(files, source, 0, 1)
    jobs.rating_lines_stream_ingest(spark, source, out)
    _deliver(files, source, 1, len(files))
    result = jobs.rating_lines_stream_ingest(spark, source, out)
    parsed = ratings.parsed_rating_lines(spark, sf001)
    _same(result, parsed.rows)
    _same(jobs.rating_lines_stream_quarantine(spark, out), parsed.quarantine)


def test_churn_stream_scoring_equals_batch(spark, sf001, scratch):
    source, files = _stage(spark, sf001, "subscribers", scratch, parts=3)
    out = os.path.join(scratch, "churn")
    model_path = jobs.train_churn_model(spark, sf001, os.path.join(scratch, "churn_model"))
    _deliver(files, source, 0, 2)
    jobs.churn_stream_scoring(spark, source, out, model_path=model_path)
    _deliver(files, source, 2, len(files))
    # A copy of an already delivered file repeats every row in it; each subscriber is scored once.
    shutil.copy(files[0], os.path.join(source, "part-99999.parquet"))
    result = jobs.churn_stream_scoring(spark, source, out, model_path=model_path)
    from pyspark.ml.classification import DecisionTreeClassificationModel

    model = DecisionTreeClassificationModel.load(model_path)
    rows = churn.labeled_examples(churn._model_rows(spark, sf001))
    expected = churn.score(model, rows).select("subscriber_id", "batch", "prediction")
    _same(result, expected)


def test_churn_stream_restart_reuses_its_model(spark, sf0001, scratch):
    source, files = _stage(spark, sf0001, "subscribers", scratch, parts=2)
    out = os.path.join(scratch, "churn_own_model")
    _deliver(files, source, 0, 1)
    jobs.churn_stream_scoring(spark, source, out, tables_dir=sf0001)
    first = os.listdir(os.path.join(out, "model"))
    _deliver(files, source, 1, len(files))
    result = jobs.churn_stream_scoring(spark, source, out, tables_dir=sf0001)
    assert os.listdir(os.path.join(out, "model")) == first
    assert result.count() == churn.labeled_examples(churn._model_rows(spark, sf0001)).count()


def test_stream_reads_every_layout(spark, sf0001, scratch):
    expected = ratings.ratings_upsert(spark, sf0001)
    table = spark.read.parquet(os.path.join(sf0001, "profile_ratings.parquet"))
    folder = os.path.join(scratch, "tables")
    table.repartition(3).write.parquet(os.path.join(folder, "profile_ratings.parquet"))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    for i, name in enumerate(f for f in os.listdir(os.path.join(folder, "profile_ratings.parquet")) if f.endswith(".parquet")):
        shutil.copy(os.path.join(folder, "profile_ratings.parquet", name), os.path.join(feed, f"arrived-{i}.parquet"))
    for i, source in enumerate((sf0001, folder, feed)):
        _same(jobs.ratings_stream_upsert(spark, source, os.path.join(scratch, f"layout{i}")), expected)
