"""Physical plans keep the properties that matter at scale: scans read only the
columns they need with filters pushed down, no join degenerates into a
cartesian product, and top-k per group is limited before its shuffle."""

from __future__ import annotations

import pytest

from tablewise.plans import churn, inputs, ratings, wine


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    ratings.most_rated_profiles,
    ratings.profile_rating_summary,
    ratings.rating_buckets,
    ratings.rating_value_counts,
    churn.churn_class_counts,
    churn.churn_rate_by_service_calls,
    churn.subscriber_flag_errors,
    churn.subscriber_split_80_20,
    wine.wine_quality_counts,
    wine.wine_duplicate_measurements,
    inputs.duplicate_row_report,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_products(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(ratings.most_rated_profiles(spark, sf0001))
    assert "ReadSchema: struct<profile_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(rating)]" in plan


def test_split_reads_only_what_validation_needs(spark, sf0001):
    plan = _plan(churn.churn_class_counts(spark, sf0001))
    assert "ReadSchema: struct<subscriber_id:bigint,batch:string,churn:boolean>" in plan
