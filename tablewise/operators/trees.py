"""Decision trees: fitting, the node table, feature importance and scoring.

Training is Spark's distributed tree learner (binned split statistics per
level, one pass per level).  The fitted tree is read back from its public
text form into a node table, and node sizes and class counts are taken from
the training rows in one aggregation, so the rules and their statistics are
ordinary DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.features import to_ml_vector


def fit_tree(train: DataFrame, features: str, label: str, names: Sequence[str], *,
             max_depth: int, max_bins: int = 32, impurity: str = "gini", seed: int = 0,
             categorical: dict[int, int] | None = None) -> DecisionTreeClassificationModel:
    """Fit a classification tree on an array<double> feature column."""
    data = to_ml_vector(train, features, names, categorical, out="_vector")
    tree = DecisionTreeClassifier(
        featuresCol="_vector",
        labelCol=label,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
        seed=seed,
    )
    return tree.fit(data)


def predict(model: DecisionTreeClassificationModel, df: DataFrame, features: str,
            names: Sequence[str], categorical: dict[int, int] | None = None) -> DataFrame:
    """Add ``prediction`` (a class index as double) to every row."""
    data = to_ml_vector(df, features, names, categorical, out="_vector")
    model = model.copy()
    model.setFeaturesCol("_vector").setPredictionCol("prediction")
    scored = model.transform(data)
    return scored.drop("_vector", "rawPrediction", "probability")


@dataclass
class Node:
    node_id: int
    depth: int
    feature: int | None = None
    threshold: float | None = None
    categories: list[float] | None = None
    leaf_prediction: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


_IF = re.compile(r"^\s*If \(feature (\d+) (<=|in) (.+)\)\s*$")
_ELSE = re.compile(r"^\s*Else \(")
_PREDICT = re.compile(r"^\s*Predict: (\S+)\s*$")


def parse_tree(debug_string: str) -> list[Node]:
    """Nodes of a tree from its debug text; children of n are 2n+1 and 2n+2."""
    lines = [ln for ln in debug_string.splitlines()[1:] if ln.strip()]
    nodes: list[Node] = []
    pos = 0

    def walk(node_id: int, depth: int) -> None:
        nonlocal pos
        line = lines[pos]
        pos += 1
        m = _PREDICT.match(line)
        if m:
            nodes.append(Node(node_id, depth, leaf_prediction=float(m.group(1))))
            return
        m = _IF.match(line)
        if not m:
            raise ValueError(f"unexpected tree line: {line!r}")
        feature, op, value = int(m.group(1)), m.group(2), m.group(3)
        node = Node(node_id, depth, feature=feature)
        if op == "<=":
            node.threshold = float(value)
        else:
            node.categories = [float(v) for v in value.strip("{}").split(",") if v.strip()]
        nodes.append(node)
        walk(2 * node_id + 1, depth + 1)
        if not _ELSE.match(lines[pos]):
            raise ValueError(f"expected Else at {lines[pos]!r}")
        pos += 1
        walk(2 * node_id + 2, depth + 1)

    walk(0, 0)
    return sorted(nodes, key=lambda n: n.node_id)


def _goes_left(node: Node, features: str) -> Column:
    value = F.col(features)[node.feature]
    if node.threshold is not None:
        return value <= F.lit(node.threshold)
    return value.isin([F.lit(c) for c in node.categories or []])


def reach_conditions(nodes: Sequence[Node], features: str) -> dict[int, Column]:
    """For every node, the condition under which a row reaches it."""
    by_id = {n.node_id: n for n in nodes}
    cond: dict[int, Column] = {0: F.lit(True)}
    for n in sorted(nodes, key=lambda n: n.node_id):
        if n.is_leaf:
            continue
        left = _goes_left(n, features)
        cond[2 * n.node_id + 1] = cond[n.node_id] & left
        cond[2 * n.node_id + 2] = cond[n.node_id] & ~left
    return {k: v for k, v in cond.items() if k in by_id}


def apply_rules(nodes: Sequence[Node], features: str) -> Column:
    """The leaf prediction for each row, evaluated from the node table alone."""
    conds = reach_conditions(nodes, features)
    expr = None
    for n in nodes:
        if n.is_leaf:
            expr = F.when(conds[n.node_id], F.lit(n.leaf_prediction)) if expr is None else expr.when(
                conds[n.node_id], F.lit(n.leaf_prediction)
            )
    return expr


def node_class_counts(nodes: Sequence[Node], train: DataFrame, features: str, label: str,
                      num_classes: int) -> dict[int, list[int]]:
    """Training rows per node and class, from one aggregation over the training rows."""
    conds = reach_conditions(nodes, features)
    aggs = []
    for n in nodes:
        for c in range(num_classes):
            aggs.append(
                F.count(F.when(conds[n.node_id] & (F.col(label) == F.lit(float(c))), F.lit(1))).alias(
                    f"n{n.node_id}_{c}"
                )
            )
    row = train.agg(*aggs).collect()[0]
    return {n.node_id: [int(row[f"n{n.node_id}_{c}"]) for c in range(num_classes)] for n in nodes}


def _gini(counts: Sequence[int]) -> float:
    total = sum(counts)
    if total == 0:
        return 0.0
    return 1.0 - sum((c / total) ** 2 for c in counts)


@dataclass
class TreeReport:
    nodes: list[Node]
    counts: dict[int, list[int]]
    names: list[str]

    def rules_frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        for n in self.nodes:
            counts = self.counts[n.node_id]
            majority = float(max(range(len(counts)), key=lambda c: (counts[c], -c))) if sum(counts) else None
            rows.append((
                n.node_id,
                n.depth,
                n.is_leaf,
                None if n.is_leaf else self.names[n.feature],
                n.threshold,
                [] if n.categories is None else list(n.categories),
                n.leaf_prediction if n.is_leaf else majority,
                sum(counts),
            ))
        schema = ("node_id int, depth int, is_leaf boolean, feature string, threshold double, "
                  "left_categories array<double>, prediction double, n_train bigint")
        return spark.createDataFrame(rows, schema)

    def importances(self) -> list[tuple[str, float, int]]:
        """(feature name, share of total weighted Gini decrease, first depth) per split feature."""
        by_id = {n.node_id: n for n in self.nodes}
        gain: dict[int, float] = {}
        first: dict[int, int] = {}
        for n in self.nodes:
            if n.is_leaf:
                continue
            parent = self.counts[n.node_id]
            left = self.counts[2 * n.node_id + 1]
            right = self.counts[2 * n.node_id + 2]
            g = sum(parent) * _gini(parent) - sum(left) * _gini(left) - sum(right) * _gini(right)
            gain[n.feature] = gain.get(n.feature, 0.0) + g
            first[n.feature] = min(first.get(n.feature, n.depth), n.depth)
        total = sum(gain.values())
        del by_id
        return [
            (self.names[f], (g / total) if total > 0 else 1.0 / len(gain), first[f])
            for f, g in sorted(gain.items())
        ]

    def features_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.importances(), "feature string, importance double, first_depth int")


def tree_report(model: DecisionTreeClassificationModel, train: DataFrame, features: str, label: str,
                names: Sequence[str]) -> TreeReport:
    nodes = parse_tree(model.toDebugString)
    counts = node_class_counts(nodes, train, features, label, model.numClasses)
    return TreeReport(nodes, counts, list(names))


def fit_forest(train: DataFrame, features: str, label: str, names: Sequence[str], *, trees: int,
               max_depth: int, max_bins: int = 32, seed: int = 0,
               categorical: dict[int, int] | None = None) -> RandomForestClassificationModel:
    """Fit a random forest of Gini trees on an array<double> feature column."""
    forest = RandomForestClassifier(
        featuresCol="_vector", labelCol=label, numTrees=trees, maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed,
    )
    return forest.fit(to_ml_vector(train, features, names, categorical, out="_vector"))


def class_probability(model: DecisionTreeClassificationModel | RandomForestClassificationModel, df: DataFrame, features: str,
                      names: Sequence[str], categorical: dict[int, int] | None = None, of: int = 1, out: str = "probability") -> DataFrame:
    """Add the probability of class ``of``: its share of the row's leaf, for a forest the mean over its trees."""
    data = to_ml_vector(df, features, names, categorical, out="_vector")
    model = model.copy()
    model.setFeaturesCol("_vector").setProbabilityCol("_classes").setRawPredictionCol("").setPredictionCol("")
    classes = vector_to_array("_classes")
    # A class that no training row had is missing from the model.
    return model.transform(data).withColumn(out, F.coalesce(F.get(classes, F.lit(of)), F.lit(0.0))).drop("_vector", "_classes")
