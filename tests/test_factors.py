"""Factor model, validation error and recommendations obey their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tablewise.plans import ratings


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return ratings._fitted(spark, sf001)


def test_factor_ids_are_train_ids(spark, fitted):
    train = fitted.train
    users = {r[0] for r in train.select("user_id").distinct().collect()}
    got = {r[0] for r in fitted.model.user_factors.select("id").collect()}
    assert got == users
    assert any(u >= 2**32 for u in users)


def test_validation_rmse_beats_mean(spark, sf001, fitted):
    err = ratings.validation_error(fitted).collect()[0]
    base = ratings.mean_baseline(fitted.rows).collect()[0]
    assert err["rmse"] < base["rmse"]
    assert err["rmse_all_rows"] <= err["rmse"]
    assert 0 < err["coverage"] <= 1


def test_prediction_is_dot_product(spark, fitted):
    preds = ratings.validation_predictions(fitted).limit(20).collect()
    uf = {r["id"]: r["factors"] for r in fitted.model.user_factors.collect()}
    pf = {r["id"]: r["factors"] for r in fitted.model.item_factors.collect()}
    for p in preds:
        want = sum(a * b for a, b in zip(uf[p["user_id"]], pf[p["profile_id"]]))
        assert abs(p["prediction"] - want) < 1e-9


def test_vectors_travel_as_floats(fitted):
    plan = ratings.validation_predictions(fitted)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as array<float>)") == 2


def test_excluding_rated(spark, sf001):
    recs = ratings.recommend_excluding_rated(spark, sf001).collect()
    rated = {
        r[0] for r in ratings.profile_ratings(spark, sf001).where(F.col("user_id") == 1).select("profile_id").collect()
    }
    assert len(recs) <= 10
    assert not ({r["profile_id"] for r in recs} & (rated | {1}))


def test_buckets_are_stable_and_uniform(spark, sf001):
    b = ratings.rating_buckets(spark, sf001)
    again = ratings.rating_buckets(spark, sf001).repartition(7)
    assert b.exceptAll(again).count() == 0
    n = b.count()
    for r in b.groupBy("bucket").count().collect():
        assert abs(r["count"] / n - 0.1) <= 4 * (0.09 / n) ** 0.5
    hot = b.where(F.col("profile_id") == 7)
    nh = hot.count()
    share = hot.where(F.col("split") == "train").count() / nh
    assert abs(share - 0.6) <= 4 * (0.24 / nh) ** 0.5


def test_rank_sweep_includes_standard_rank(spark, sf0001):
    rows = {r["rank"]: r for r in ratings.als_rank_sweep(spark, sf0001).collect()}
    assert sorted(rows) == list(ratings.SWEEP_RANKS)
    assert all(r["rmse"] > 0 and 0 < r["coverage"] <= 1 for r in rows.values())


def test_validation_by_activity_covers_scored_rows(spark, sf001, fitted):
    bands = ratings.als_validation_by_activity(spark, sf001).collect()
    err = ratings.validation_error(fitted).collect()[0]
    assert sum(b["n_scored"] for b in bands) == err["n_scored"]
    assert all(b["rmse"] >= 0 and b["activity_band"] is not None for b in bands)
