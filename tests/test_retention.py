"""Forest, retention list and cross-validation: laws, plain versions, and what may not influence what."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tablewise.plans import churn, retention
from tablewise.session import write_table


def test_forest_and_tree_share_test_rows(spark, sf001):
    rows = {row["model"]: row for row in retention.churn_forest_job(spark, sf001).collect()}
    tree, forest = rows["tree"], rows["forest"]
    assert tree["n_test"] == forest["n_test"] == tree["tp"] + tree["fp"] + tree["fn"] + tree["tn"]
    assert tree["tp"] + tree["fn"] == forest["tp"] + forest["fn"]
    cells = {(row["label"], row["prediction"]): row["n"] for row in churn.churn_confusion_matrix(spark, sf001).collect()}
    assert (tree["tp"], tree["fp"], tree["fn"], tree["tn"]) == (cells[1, 1], cells[0, 1], cells[1, 0], cells[0, 0])
    assert tree["auc"] > 0.5 and forest["auc"] > 0.5


def test_retention_list_laws(spark, sf001):
    found = retention.churn_retention_job(spark, sf001).orderBy("rank").collect()
    assert [row["rank"] for row in found] == list(range(1, len(found) + 1))
    caught = 0
    for before, row in zip([None, *found], found):
        caught += int(row["label"])
        assert row["n_caught"] == caught and 0 <= row["risk"] <= 1
        assert before is None or (-before["risk"], before["subscriber_id"]) < (-row["risk"], row["subscriber_id"])
    risk = {label: [row["risk"] for row in found if row["label"] == label] for label in (0.0, 1.0)}
    assert sum(risk[1.0]) / len(risk[1.0]) > sum(risk[0.0]) / len(risk[0.0])


def _flipped(spark, tables, out, what):
    """The subscribers with the final batch's labels turned round."""
    rows = spark.read.parquet(f"{tables}/subscribers.parquet")
    write_table(rows.withColumn("churn", F.when(F.col("batch") == "final", ~F.col("churn")).otherwise(F.col("churn"))), f"{out}/subscribers.parquet")
    return what(spark, out).collect()


def test_final_labels_change_neither_risk_nor_rank(spark, sf0001, scratch):
    plain = {row["subscriber_id"]: row for row in retention.churn_retention_job(spark, sf0001).collect()}
    for row in _flipped(spark, sf0001, scratch, retention.churn_retention_job):
        own = plain[row["subscriber_id"]]
        assert (row["rank"], row["risk"], row["label"]) == (own["rank"], own["risk"], 1 - own["label"])


def test_cross_validation_laws(spark, sf0001, scratch):
    found = retention.churn_cross_validation_job(spark, sf0001).collect()
    assert len(found) == 26 and sum(row["evaluated_on"] == "final" for row in found) == 1
    main = churn.subscriber_model_table(spark, sf0001).where("batch = 'main'").count()
    churners = {}
    for row in found:
        assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["n_rows"]
        assert churners.setdefault(row["evaluated_on"], row["tp"] + row["fn"]) == row["tp"] + row["fn"]
    for depth in retention.DEPTHS:
        assert sum(row["n_rows"] for row in found if row["max_depth"] == depth and row["evaluated_on"] != "final") == main
    folds = lambda rows: sorted(tuple(row) for row in rows if row["evaluated_on"] != "final")
    chosen = lambda rows: [row["max_depth"] for row in rows if row["evaluated_on"] == "final"]
    flipped = _flipped(spark, sf0001, scratch, retention.churn_cross_validation_job)
    assert (folds(flipped), chosen(flipped)) == (folds(found), chosen(found))


def test_best_depth_prefers_the_smaller_on_ties():
    counts = {(depth, fold): {"tp": 2 + (depth in (3, 4)), "fp": 1, "fn": 1, "tn": 5} for depth in retention.DEPTHS for fold in range(1, 6)}
    assert retention.best_depth(counts) == 3
