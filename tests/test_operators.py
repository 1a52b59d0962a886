"""Operators on small hand-made tables: metrics, label index, tree text, hashing."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from tablewise.functions.hashing import uniform
from tablewise.operators.features import label_index
from tablewise.operators.trees import parse_tree
from tablewise.plans.sql_common import uniform as uniform_sql


def test_label_index_ties_sort_as_text(spark):
    df = spark.createDataFrame([(q,) for q in [9, 10, 5, 5, 5, 7, 7]], "quality int")
    rows = {r["quality"]: r["label"] for r in label_index(df, "quality").collect()}
    assert rows == {5: 0.0, 7: 1.0, 10: 2.0, 9: 3.0}


def test_parse_tree_with_category_sets():
    # Made-up tree text in the layout Spark prints.
    text = """DecisionTreeClassificationModel: uid=x, depth=2, numNodes=5, numClasses=3, numFeatures=4
  If (feature 2 in {0.0,3.0})
   If (feature 0 <= -1.5)
    Predict: 2.0
   Else (feature 0 > -1.5)
    Predict: 0.0
  Else (feature 2 not in {0.0,3.0})
   Predict: 1.0
"""
    nodes = {n.node_id: n for n in parse_tree(text)}
    assert sorted(nodes) == [0, 1, 2, 3, 4]
    assert nodes[0].categories == [0.0, 3.0] and nodes[1].threshold == -1.5
    assert nodes[2].is_leaf and nodes[2].leaf_prediction == 1.0
    assert nodes[3].depth == 2 and nodes[4].leaf_prediction == 0.0


def test_uniform_matches_sql(spark):
    rows = [(1, "a"), (2, None), (2**40, "x y")]
    df = spark.createDataFrame(rows, "k long, s string")
    got = {r["k"]: r["u"] for r in df.select("k", uniform(7, "k", "s").alias("u")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k BIGINT, s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", rows)
    want = dict(con.execute(f"SELECT k, {uniform_sql(7, 'k', 's')} FROM t").fetchall())
    assert got == want
    assert all(0.0 <= v < 1.0 for v in got.values())
    df2 = df.repartition(3).select("k", uniform(7, "k", "s").alias("u"))
    assert {r["k"]: r["u"] for r in df2.collect()} == got
    assert df.select(uniform(8, "k", "s").alias("u")).where(F.col("u").isin(list(got.values()))).count() == 0


def test_correlation_edge_cases(spark):
    from tablewise.operators.profile import correlation_matrix

    # Made-up columns: a constant one, one with nulls, and two that move together.
    rows = [(1.0, 5.0, None, 2.0), (2.0, 5.0, 1.0, 4.0), (3.0, 5.0, 2.0, 6.0), (4.0, 5.0, 2.0, 8.5)]
    df = spark.createDataFrame(rows, "a double, c double, n double, b double")
    r = {(x["col_a"], x["col_b"]): x for x in correlation_matrix(df, ["a", "c", "n", "b"]).collect()}
    assert len(r) == 16
    assert r[("a", "c")]["r"] is None and r[("c", "c")]["r"] is None
    assert r[("a", "a")]["r"] == 1.0 and r[("a", "c")]["n_pairs"] == 4
    assert r[("a", "n")]["n_pairs"] == 3 and r[("n", "a")]["r"] == r[("a", "n")]["r"]
    import numpy as np

    assert abs(r[("a", "b")]["r"] - np.corrcoef([1, 2, 3, 4], [2, 4, 6, 8.5])[0, 1]) < 1e-12
    one = correlation_matrix(df.limit(1), ["a", "b"]).collect()
    assert all(x["r"] is None and x["n_pairs"] == 1 for x in one)
    empty = correlation_matrix(df.where("a > 100"), ["a", "b"]).collect()
    assert len(empty) == 4 and all(x["r"] is None and x["n_pairs"] == 0 for x in empty)


def test_label_index_fitted_on_train_only(spark, sf0001):
    from tablewise.plans import wine

    rows = wine.wine_feature_transform(spark, sf0001)
    train = rows.where(F.col("split") == "train")
    expected = {r["quality"]: r["label"] for r in label_index(train, "quality").collect()}
    for r in rows.select("quality", "label").distinct().collect():
        assert r["label"] == expected.get(r["quality"])
