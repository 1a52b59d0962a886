"""Wine quality: validation, profiling, reproducible splits and samples, label
indexing, feature packing, elastic-net regression and multiclass trees.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds
``wine_samples.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import metrics, profile, regression, sampling, trees
from tablewise.operators.features import label_index, pack_features, with_label, with_value
from tablewise.operators.validate import WINE_MEASUREMENTS, validate_wine, write_validated
from tablewise.session import report, run_dir, write_table
from tablewise.sources.tables import read_table

FEATURES = WINE_MEASUREMENTS
SPLIT_SEED = 100
RAW_TREE_SPLIT_SEED = 2020
SAMPLE_SEED = 10
TREE_SEED = 42
TREE_DEPTH = 3
TREE_BINS = 32
# Standard regression settings of the quality job: 3 iterations, regularisation 0.3, L1 share 0.8.
LINEAR_ITERATIONS = 3
LINEAR_REG = 0.3
LINEAR_L1 = 0.8


def wine_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wine_samples")


def wine_samples_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct complete analyses; rows with a missing value quarantined with a reason."""
    raw = wine_samples(spark, tables_dir)
    out = out_dir or run_dir(spark, "wine_samples_validate")
    valid, quarantine, _ = write_validated(validate_wine(raw), f"{out}/checked")
    report(spark, f"{out}/report", valid=valid.count(), invalid=quarantine.count())
    return valid


def prepared(spark: SparkSession, tables_dir: str, valid: DataFrame | None = None) -> DataFrame:
    """Valid distinct analyses with their features packed in table order."""
    if valid is None:
        valid = validate_wine(wine_samples(spark, tables_dir)).valid
    return valid.select("sample_id", pack_features(FEATURES).alias("features"), "quality")


def with_split(rows: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = 0.7) -> DataFrame:
    return sampling.assign_split(rows, ["sample_id"], seed, train_fraction)


def wine_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature array per valid analysis."""
    return prepared(spark, tables_dir)


def wine_split_70_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'train' or 'test' per valid analysis, from sample_id and seed 100 only."""
    return with_split(prepared(spark, tables_dir).select("sample_id"))


def wine_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality values indexed by falling frequency over all valid analyses."""
    return label_index(prepared(spark, tables_dir), "quality")


@dataclass
class Transformed:
    rows: DataFrame
    index: DataFrame
    unseen_test_qualities: list


def feature_transform(spark: SparkSession, tables_dir: str, valid: DataFrame | None = None) -> Transformed:
    """Label index fitted on train rows only and applied to train and test rows."""
    rows = with_split(prepared(spark, tables_dir, valid))
    index = write_table(label_index(rows.where(F.col("split") == "train"), "quality"), run_dir(spark, "quality_index"))
    out = with_label(rows, index, "quality")
    unseen = sorted(
        r["quality"] for r in out.where((F.col("split") == "test") & F.col("label").isNull())
        .select("quality").distinct().collect()
    )
    return Transformed(out, index, unseen)


def wine_feature_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test rows with the train-fitted label and the packed features.

    Reports test qualities that never occur in train (their label is null).
    """
    t = feature_transform(spark, tables_dir)
    unseen = {f"unseen_quality_{i}": quality for i, quality in enumerate(t.unseen_test_qualities, 1)}
    report(spark, f"{run_dir(spark, 'wine_feature_transform')}/report", unseen_test_qualities=len(unseen), **unseen)
    return t.rows.select("sample_id", "split", "quality", "label", "features")


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def fit_source_linear(train: DataFrame):
    return regression.fit_linear(
        train, "features", "quality", max_iter=LINEAR_ITERATIONS, reg=LINEAR_REG, l1_ratio=LINEAR_L1
    )


def wine_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net coefficients and intercept of raw quality on the measurements (train rows)."""
    train = _train(with_split(prepared(spark, tables_dir)))
    model = fit_source_linear(train)
    return regression.coefficients_frame(spark, model, FEATURES)


def wine_alcohol_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converged one-feature elastic-net fit of quality on alcohol over all valid rows."""
    rows = prepared(spark, tables_dir).select(F.array(F.col("features")[10]).alias("x"), "quality").persist()
    model = regression.fit_linear(rows, "x", "quality", max_iter=1000, reg=LINEAR_REG, l1_ratio=LINEAR_L1, tol=1e-12)
    n = rows.count()
    rows.unpersist()
    return spark.createDataFrame(
        [(n, float(model.coefficients[0]), float(model.intercept))], "n bigint, slope double, intercept double"
    )


def wine_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct wine rows with a missing measurement or score, with the first null column."""
    return validate_wine(wine_samples(spark, tables_dir)).quarantine


# ---------------------------------------------------------------------------
# Multiclass tree on the label index


@dataclass
class QualityTree:
    rows: DataFrame
    index: DataFrame
    model: object
    unseen: list

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def fit_quality_tree(spark: SparkSession, tables_dir: str, valid: DataFrame | None = None) -> QualityTree:
    t = feature_transform(spark, tables_dir, valid)
    rows = t.rows
    model = trees.fit_tree(
        rows.where(F.col("split") == "train"), "features", "label", FEATURES,
        max_depth=TREE_DEPTH, max_bins=TREE_BINS, seed=TREE_SEED,
    )
    return QualityTree(rows, t.index, model, t.unseen_test_qualities)


def _scored_test(q: QualityTree) -> DataFrame:
    """Test rows with the predicted quality (index mapped back to the score)."""
    scored = trees.predict(q.model, q.test, "features", FEATURES)
    return with_value(scored.select("sample_id", F.col("quality").alias("actual"), "prediction"), q.index, "quality").drop("prediction")


def wine_tree_fit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node count, depth, class count and train rows of the multiclass quality tree."""
    q = fit_quality_tree(spark, tables_dir)
    n_train = q.train.count()
    return spark.createDataFrame(
        [(q.model.numNodes, q.model.depth, q.index.count(), n_train)],
        "num_nodes int, depth int, n_classes int, n_train bigint",
    )


def _quality_classes(q: QualityTree) -> list:
    return metrics.distinct_classes(q.rows, "quality")


def wine_tree_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted quality on test rows, over every quality seen in train or test."""
    q = fit_quality_tree(spark, tables_dir)
    return metrics.confusion_counts(
        _scored_test(q), _quality_classes(q), "actual", "predicted", "int", ("actual", "predicted")
    )


def wine_tree_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-quality precision and recall, and overall test accuracy."""
    q = fit_quality_tree(spark, tables_dir)
    scored = _scored_test(q)
    conf = metrics.confusion_counts(scored, _quality_classes(q), "actual", "predicted", "int", ("actual", "predicted"))
    per_class = metrics.class_metrics(conf, "actual", "predicted", "quality")
    acc = metrics.overall_metrics(scored, "actual", "predicted").select("accuracy")
    accuracy = acc.collect()[0]["accuracy"]
    return per_class.withColumn("accuracy", F.lit(accuracy).cast("double"))


def model_errors(predicted: DataFrame, actual: str, models: list[str]) -> DataFrame:
    """Test error of each of ``models``, which are columns of predictions for ``actual``, in one pass."""
    spread = F.var_pop(actual) * F.count(actual)
    rows = []
    for model in models:
        error = F.col(model) - F.col(actual)
        squares = F.sum(error * error)
        rows.append(F.struct(
            F.lit(model).alias("model"), F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"), F.when(spread > 0, 1 - squares / spread).alias("r2"),
        ))
    return predicted.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def wine_model_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of the quality regression and the quality tree, beside always predicting the mean train quality."""
    q = fit_quality_tree(spark, tables_dir)
    linear = fit_source_linear(q.train)
    mean = q.train.agg(F.avg("quality")).first()[0]
    value = sum((F.col("features")[i] * float(c) for i, c in enumerate(linear.coefficients)), F.lit(float(linear.intercept)))
    scored = trees.predict(q.model, q.test, "features", FEATURES).select(
        F.col("quality").alias("actual"), value.alias("linear"), F.lit(mean).alias("mean"), "prediction"
    )
    return model_errors(with_value(scored, q.index, "quality").withColumnRenamed("predicted", "tree"), "actual", ["linear", "tree", "mean"])


SWEEP_DEPTHS = (1, 2, 3, 4, 5)


def wine_tree_depth_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy and size of the multiclass quality tree for depths 1 to 5.

    The split and train-fitted label index are those of the quality job, so
    depth 3 reproduces its tree; the prepared rows are cached across fits.
    """
    t = feature_transform(spark, tables_dir)
    rows = t.rows.persist()
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    out = []
    for depth in SWEEP_DEPTHS:
        model = trees.fit_tree(train, "features", "label", FEATURES, max_depth=depth, max_bins=TREE_BINS, seed=TREE_SEED)
        scored = trees.predict(model, test, "features", FEATURES).select("sample_id", F.col("quality").alias("actual"), "prediction")
        scored = with_value(scored, t.index, "quality")
        acc = metrics.overall_metrics(scored, "actual", "predicted").collect()[0]["accuracy"]
        out.append((depth, model.numNodes, model.depth, acc))
    rows.unpersist()
    return spark.createDataFrame(out, "max_depth int, num_nodes int, depth int, test_accuracy double")


def wine_raw_label_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A tree whose classes are the raw quality scores (0 .. max train quality), 80/20 split.

    Writes the tree's rules next to the predictions.
    """
    rows = with_split(prepared(spark, tables_dir), RAW_TREE_SPLIT_SEED, 0.8).withColumn(
        "label", F.col("quality").cast("double")
    )
    train = rows.where(F.col("split") == "train")
    model = trees.fit_tree(train, "features", "label", FEATURES, max_depth=TREE_DEPTH, max_bins=TREE_BINS, seed=TREE_SEED)
    out = out_dir or run_dir(spark, "wine_raw_label_tree")
    write_table(trees.tree_report(model, train, "features", "label", FEATURES).rules_frame(spark), f"{out}/rules")
    scored = trees.predict(model, rows.where(F.col("split") == "test"), "features", FEATURES)
    return write_table(scored.select("sample_id", "label", "prediction"), f"{out}/predictions")


def wine_quality_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regression coefficients and tree size and accuracy, as one report table.

    Validates and quarantines the input, fits the label index on train rows
    only, counts test qualities unseen in train, and writes the report.
    """
    out = out_dir or run_dir(spark, "wine_quality_job")
    # Validated once and written with the quarantine: every later step reads this table.
    valid = write_validated(validate_wine(wine_samples(spark, tables_dir)), f"{out}/checked").valid
    q = fit_quality_tree(spark, tables_dir, valid)
    train = q.train
    linear = fit_source_linear(train)
    scored = _scored_test(q)
    acc = metrics.overall_metrics(scored, "actual", "predicted").collect()[0]
    n_train = train.count()
    rows = [("linear", term, coef) for term, coef in regression.coefficient_rows(linear, FEATURES)]
    rows += [
        ("tree", "num_nodes", float(q.model.numNodes)),
        ("tree", "depth", float(q.model.depth)),
        ("tree", "train_rows", float(n_train)),
        ("tree", "test_rows", float(acc["n_test"])),
        ("tree", "accuracy", float(acc["accuracy"]) if acc["accuracy"] is not None else None),
    ]
    report(spark, f"{out}/counts", unseen_test_qualities=len(q.unseen))
    frame = spark.createDataFrame(rows, "model string, metric string, value double")
    return write_table(frame, f"{out}/report")


# ---------------------------------------------------------------------------
# Profiling


def wine_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The double columns (the measurements) with their position."""
    return profile.numeric_columns_frame(wine_samples(spark, tables_dir), ("double",), with_type=False)


def wine_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every int or double column."""
    df = wine_samples(spark, tables_dir)
    cols = [n for _, n, _ in profile.numeric_columns(df, ("int", "double"))]
    return profile.column_profile(df, cols, with_type=False)


def wine_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of the eleven measurements."""
    df = wine_samples(spark, tables_dir)
    return profile.correlation_matrix(df, [n for _, n, _ in profile.numeric_columns(df, ("double",))])


def wine_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and share of distinct rows per quality score."""
    df = wine_samples(spark, tables_dir)
    # Rows equal in sample_id are copies, so (sample_id, quality) groups are distinct rows.
    per_id = df.groupBy("quality", "sample_id").agg(F.count(F.lit(1)).alias("_c"))
    per_q = per_id.groupBy("quality").agg(F.sum("_c").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_distinct"))
    total = per_id.agg(F.count(F.lit(1))).collect()[0][0]
    return per_q.withColumn("share", F.col("n_distinct") / F.lit(float(total)))


def wine_duplicate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct sample ids sharing every measurement and the score."""
    keys = [*FEATURES, "quality"]
    # Distinct (measurements, sample_id) first; each group then counts its ids.
    ids = wine_samples(spark, tables_dir).select(*keys, "sample_id").distinct()
    groups = ids.groupBy(*keys).agg(
        F.min("sample_id").alias("first_sample_id"), F.count(F.lit(1)).alias("n_samples")
    )
    return groups.where(F.col("n_samples") >= 2).select("first_sample_id", "n_samples", "quality")


def wine_sample_10pct(spark: SparkSession, tables_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """About 10% of sample ids, each kept whole with all its rows."""
    return sampling.bernoulli_sample(wine_samples(spark, tables_dir), ["sample_id"], seed, 0.10)
