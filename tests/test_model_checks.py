"""Checks of fitted models: errors of the wine models, and flower clusters beside the recorded kinds."""

from __future__ import annotations

import pytest

from tablewise.plans import flowers, wine


def test_model_errors_by_hand(spark):
    rows = spark.createDataFrame([(5, 6.0, 5.5), (6, 6.0, 5.5)], "actual int, a double, b double")
    found = {r.model: r for r in wine.model_errors(rows, "actual", ["a", "b"]).collect()}
    assert (found["a"].n_test, found["a"].mae, found["a"].r2) == (2, 0.5, -1.0)
    assert found["a"].rmse == pytest.approx(0.5**0.5)
    assert (found["b"].mae, found["b"].rmse, found["b"].r2) == (0.5, 0.5, 0.0)
    assert [r.r2 for r in wine.model_errors(rows.limit(1), "actual", ["a"]).collect()] == [None]
    assert [r.n_test for r in wine.model_errors(rows.limit(0), "actual", ["a"]).collect()] == [0]


def test_regression_beats_the_mean(spark, sf001):
    found = {r.model: r for r in wine.wine_model_errors(spark, sf001).collect()}
    n_test = wine.wine_split_70_30(spark, sf001).where("split = 'test'").count()
    assert {r.n_test for r in found.values()} == {n_test} and set(found) == {"linear", "tree", "mean"}
    assert found["linear"].rmse < found["mean"].rmse and found["mean"].r2 <= 0
    assert all(r.mae <= r.rmse for r in found.values())


def test_kinds_cover_all_clusters(spark, sf001):
    found = flowers.flower_cluster_kinds(spark, sf001).collect()
    sizes = {r.cluster: r.n_points for r in flowers.flower_kmeans_fit(spark, sf001).collect()}
    assert {j: sum(r.n_points for r in found if r.cluster == j) for j in sizes} == sizes
    for kind in {r.kind for r in found}:
        own = [r for r in found if r.kind == kind]
        assert sorted(r.cluster for r in own) == [0, 1, 2]
        assert sum(r.share for r in own) == pytest.approx(1.0)
