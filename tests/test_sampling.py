"""Seeded samples stay within their binomial tolerances and repeat exactly."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablewise.operators.sampling import balance_classes
from tablewise.operators.validate import validate_subscribers
from tablewise.plans import churn, wine


def _within(count: int, n: int, p: float) -> bool:
    return abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1e-9


def _main(spark, folder):
    return validate_subscribers(churn.subscribers(spark, folder)).valid.where(F.col("batch") == "main")


def test_stratified_sample(spark, sf001):
    main = _main(spark, sf001)
    stayers = main.where(~F.col("churn")).count()
    churners = main.where(F.col("churn")).count()
    sample = churn.churn_stratified_sample(spark, sf001)
    assert sample.where(F.col("churn")).count() == churners
    assert _within(sample.where(~F.col("churn")).count(), stayers, 388 / 2278)
    assert sample.exceptAll(churn.churn_stratified_sample(spark, sf001).repartition(3)).count() == 0


def test_balanced_sample(spark, odd):
    main = _main(spark, odd)
    counts = {r["churn"]: r["count"] for r in main.groupBy("churn").count().collect()}
    m = min(counts.values())
    got = {r["churn"]: r["count"] for r in churn.churn_balanced_sample(spark, odd).groupBy("churn").count().collect()}
    smallest = min(counts, key=counts.get)
    assert got[smallest] == m
    for cls, c in counts.items():
        assert _within(got.get(cls, 0), c, m / c)


def test_wine_sample_keeps_whole_ids(spark, odd):
    raw = wine.wine_samples(spark, odd)
    sample = wine.wine_sample_10pct(spark, odd)
    ids = raw.select("sample_id").distinct().count()
    kept = sample.select("sample_id").distinct()
    assert _within(kept.count(), ids, 0.10)
    assert raw.join(kept, "sample_id").count() == sample.count()


def test_sampled_correlations_close_to_full(spark, sf001):
    full = {(r["col_a"], r["col_b"]): r for r in churn.subscriber_correlations(spark, sf001).collect()}
    for r in churn.subscriber_correlations_sampled(spark, sf001).collect():
        f = full[(r["col_a"], r["col_b"])]
        assert _within(r["n_pairs"], f["n_pairs"], 0.10)
        if r["r"] is not None and f["r"] is not None:
            assert abs(r["r"] - f["r"]) <= 4 * (1 - f["r"] ** 2) / math.sqrt(r["n_pairs"]) + 1e-6


def test_pruned_columns_drop_charges(spark, sf001):
    rows = {r["column_name"]: r for r in churn.subscriber_pruned_columns(spark, sf001).collect()}
    for period in ("day", "eve", "night", "intl"):
        assert not rows[f"total_{period}_charge"]["kept"]
        assert rows[f"total_{period}_charge"]["dropped_for"] == f"total_{period}_minutes"
    assert all(r["kept"] == (r["dropped_for"] is None) for r in rows.values())


def test_balancing_takes_any_number_of_classes(spark):
    rows = spark.range(60_000).selectExpr("id", "id % 20000 as label")
    assert balance_classes(rows, "label", ["id"], 1).count() == 60_000
