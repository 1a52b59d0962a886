"""Churn and wine trees: node tables, predictions and metrics obey their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewise.operators import trees
from tablewise.plans import churn, wine


def test_churn_rules_reproduce_predictions(spark, sf001):
    m = churn.fit_churn_models(spark, sf001, balanced=False)
    report = trees.tree_report(m.original, m.train, "features", "label", churn.FEATURES)
    rules = {r["node_id"]: r for r in report.rules_frame(spark).collect()}
    assert 1 <= len(rules) <= 7
    for node_id, r in rules.items():
        assert r["depth"] <= 2
        if not r["is_leaf"]:
            assert r["feature"] in churn.FEATURES
            assert rules[2 * node_id + 1]["n_train"] + rules[2 * node_id + 2]["n_train"] == r["n_train"]
    scored = churn.score(m.original, m.test).withColumn("by_hand", trees.apply_rules(report.nodes, "features"))
    assert scored.where(F.col("by_hand") != F.col("prediction")).count() == 0
    assert rules[0]["n_train"] == m.train.count()


def test_churn_features_match_split_nodes(spark, sf001):
    rules = churn.churn_tree_rules(spark, sf001).collect()
    feats = churn.churn_tree_features(spark, sf001).collect()
    split = {r["feature"] for r in rules if not r["is_leaf"]}
    assert {f["feature"] for f in feats} == split
    assert abs(sum(f["importance"] for f in feats) - 1.0) < 1e-9
    assert all(f["importance"] > 0 for f in feats)


def test_importance_agrees_with_spark(spark, sf001):
    m = churn.fit_churn_models(spark, sf001, balanced=False)
    report = trees.tree_report(m.original, m.train, "features", "label", churn.FEATURES)
    spark_imp = m.original.featureImportances.toArray()
    for name, imp, _ in report.importances():
        assert abs(spark_imp[churn.FEATURES.index(name)] - imp) < 1e-9


def test_churn_metrics_are_consistent(spark, sf001):
    conf = churn.churn_confusion_matrix(spark, sf001).collect()
    assert len(conf) == 4
    preds = churn.churn_tree_predictions(spark, sf001)
    n_test = preds.count()
    assert sum(r["n"] for r in conf) == n_test
    overall = churn.churn_overall_metrics(spark, sf001).collect()[0]
    assert overall["n_test"] == n_test
    assert overall["accuracy"] == overall["precision"] == overall["recall"] == overall["f1"]
    per = {r["label"]: r for r in churn.churn_class_metrics(spark, sf001).collect()}
    cell = {(r["label"], r["prediction"]): r["n"] for r in conf}
    assert per[1.0]["tp"] == cell[(1.0, 1.0)] and per[1.0]["fp"] == cell[(0.0, 1.0)]


def test_churn_job_shares_test_rows(spark, sf0001):
    rows = churn.churn_tree_job(spark, sf0001).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    assert set(by_model) == {"original", "balanced"}
    actual = {m: sorted((r["label"], r["n_actual"]) for r in rs) for m, rs in by_model.items()}
    assert actual["original"] == actual["balanced"]
    for rs in by_model.values():
        assert sum(r["n_actual"] for r in rs) == sum(r["n_predicted"] for r in rs)


def test_split_and_train_cover_main_rows(spark, sf001):
    split = churn.subscriber_split_80_20(spark, sf001)
    again = churn.subscriber_split_80_20(spark, sf001).repartition(5, "subscriber_id")
    assert split.exceptAll(again).count() == 0
    n = split.count()
    test_share = split.where(F.col("split") == "test").count() / n
    assert abs(test_share - 0.2) <= 4 * (0.16 / n) ** 0.5
    other = churn.subscriber_split_80_20(spark, sf001, seed=churn.SPLIT_SEED + 1)
    assert split.exceptAll(other).count() > 0


def test_wine_tree_summary_and_confusion(spark, sf001):
    s = wine.wine_tree_fit_summary(spark, sf001).collect()[0]
    assert s["depth"] <= 3 and s["num_nodes"] % 2 == 1 and s["num_nodes"] <= 2 ** (s["depth"] + 1) - 1
    conf = wine.wine_tree_confusion_matrix(spark, sf001).collect()
    classes = {r["actual"] for r in conf}
    assert len(conf) == len(classes) ** 2
    n_test = wine.with_split(wine.prepared(spark, sf001)).where(F.col("split") == "test").count()
    assert sum(r["n"] for r in conf) == n_test


def test_wine_linear_fit_beats_variance(spark, sf001):
    from tablewise.operators import regression

    train = wine.with_split(wine.prepared(spark, sf001)).where(F.col("split") == "train")
    model = wine.fit_source_linear(train)
    mse = regression.training_mse(model, train, "features", "quality")
    var = train.agg(F.var_pop("quality")).collect()[0][0]
    assert mse <= var
    rows = wine.wine_linear_fit(spark, sf001).collect()
    assert [r["term"] for r in rows] == [*wine.FEATURES, "intercept"]


def test_wine_quality_job_laws(spark, sf0001):
    rows = {(r["model"], r["metric"]): r["value"] for r in wine.wine_quality_job(spark, sf0001).collect()}
    prepared = wine.prepared(spark, sf0001).count()
    assert rows[("tree", "train_rows")] + rows[("tree", "test_rows")] == prepared
    assert rows[("tree", "depth")] <= 3


def test_raw_label_tree_predicts_train_qualities(spark, sf001):
    preds = wine.wine_raw_label_tree(spark, sf001)
    train_q = {
        float(r["quality"])
        for r in wine.with_split(wine.prepared(spark, sf001), wine.RAW_TREE_SPLIT_SEED, 0.8)
        .where(F.col("split") == "train").select("quality").distinct().collect()
    }
    assert {r["prediction"] for r in preds.select("prediction").distinct().collect()} <= train_q


def test_holdout_metrics_match_holdout_scores(spark, sf0001):
    scored = churn.churn_holdout_scoring(spark, sf0001)
    per = {r["label"]: r for r in churn.churn_holdout_class_metrics(spark, sf0001).collect()}
    n = scored.count()
    assert sum(r["tp"] + r["fn"] for r in per.values()) == n
    for label, r in per.items():
        tp = scored.where((F.col("label") == label) & (F.col("prediction") == label)).count()
        assert r["tp"] == tp


def test_subscriber_quarantine_law(spark, odd):
    raw = churn.subscribers(spark, odd)
    bad = churn.subscriber_quarantine(spark, odd)
    good = churn.subscribers_validate(spark, odd)
    assert bad.count() + good.count() == raw.distinct().count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_depth_sweep_includes_job_tree(spark, sf0001):
    sweep = {r["max_depth"]: r for r in wine.wine_tree_depth_sweep(spark, sf0001).collect()}
    assert sorted(sweep) == list(wine.SWEEP_DEPTHS)
    for d, r in sweep.items():
        assert r["depth"] <= d and r["num_nodes"] <= 2 ** (d + 1) - 1
        assert 0.0 <= r["test_accuracy"] <= 1.0
    summary = wine.wine_tree_fit_summary(spark, sf0001).collect()[0]
    assert sweep[3]["num_nodes"] == summary["num_nodes"]
