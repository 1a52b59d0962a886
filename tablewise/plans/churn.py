"""Telecom churn: validation, the modelling table, samples and splits,
decision trees on original and class-balanced rows, evaluation and profiling.

Every function here takes ``(spark, tables_dir)`` and returns a DataFrame;
``tables_dir`` holds ``subscribers.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.hashing import uniform
from tablewise.operators import metrics, profile, sampling, trees
from tablewise.operators.features import categorical_metadata, pack_features
from tablewise.operators.validate import SUBSCRIBER_FLAGS, validate_subscribers, write_validated
from tablewise.session import report, run_dir, write_table
from tablewise.sources.tables import read_table

# Columns left out of the model: location codes and the charges, which are
# fixed tariffs times the minutes and so carry no extra information.
DROPPED = (
    "state",
    "area_code",
    "total_day_charge",
    "total_eve_charge",
    "total_night_charge",
    "total_intl_charge",
)
FEATURES = (
    "account_length",
    "international_plan",
    "voice_mail_plan",
    "number_vmail_messages",
    "total_day_minutes",
    "total_day_calls",
    "total_eve_minutes",
    "total_eve_calls",
    "total_night_minutes",
    "total_night_calls",
    "total_intl_minutes",
    "total_intl_calls",
    "customer_service_calls",
)
# The two plan flags (positions 1 and 2) are categorical with two values.
CATEGORICAL = {1: 2, 2: 2}

SPLIT_SEED = 8020
STRATIFY_SEED = 388
BALANCE_SEED = 2278
TRAIN_BALANCE_SEED = 1216
CORR_SAMPLE_SEED = 10
TREE_SEED = 42
TREE_DEPTH = 2
TREE_BINS = 32
# Fixed fractions of the stratified churn sample: all churners, 388 of 2278 stayers.
STRATIFIED_FRACTIONS = {True: 1.0, False: 388.0 / 2278.0}


def subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscribers")


def subscribers_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct valid subscriber rows with normalised plan flags; invalid rows quarantined.

    Writes ``valid`` and ``quarantine`` tables and reports the counts of
    repeated, valid and invalid rows.
    """
    raw = subscribers(spark, tables_dir)
    out = out_dir or run_dir(spark, "subscribers_validate")
    valid, quarantine, _ = write_validated(validate_subscribers(raw), f"{out}/checked")
    totals = raw.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    n_valid, n_bad = valid.count(), quarantine.count()
    report(spark, f"{out}/report", rows=totals, repeats=totals - n_valid - n_bad, valid=n_valid, invalid=n_bad)
    return valid


def subscriber_flag_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan-flag values a strict 'Yes'/'No' encoder would reject, per subscriber and column."""
    raw = subscribers(spark, tables_dir)
    long = raw.select(
        "subscriber_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SUBSCRIBER_FLAGS])
        ).alias("_f"),
    ).select("subscriber_id", "_f.column_name", "_f.value")
    bad = long.where(F.col("value").isNull() | ~F.col("value").isin("Yes", "No"))
    return bad.groupBy("subscriber_id", "column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def model_table(valid: DataFrame) -> DataFrame:
    """Validated rows as the numeric modelling table: flags 1.0/0.0, churn last."""
    kept = valid.drop(*DROPPED)
    features = [c for c in kept.columns if c not in ("subscriber_id", "batch", "churn")]
    if tuple(features) != FEATURES:
        raise ValueError(f"unexpected feature columns after dropping {DROPPED}: {features}")
    cols = [
        F.when(F.col(c) == "Yes", F.lit(1.0)).otherwise(F.lit(0.0)).alias(c)
        if c in SUBSCRIBER_FLAGS
        else F.col(c).cast("double").alias(c)
        for c in FEATURES
    ]
    return kept.select("subscriber_id", "batch", *cols, F.col("churn").cast("double").alias("churn"))


def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_table(validate_subscribers(subscribers(spark, tables_dir)).valid)


def subscriber_model_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The churn modelling table, written and read back."""
    out = out_dir or run_dir(spark, "subscriber_model_table")
    return write_table(_model_rows(spark, tables_dir), f"{out}/model_table")


def labeled_examples(rows: DataFrame) -> DataFrame:
    """``(subscriber_id, batch, label, features)`` from modelling rows."""
    features = pack_features(FEATURES).alias("features", metadata=categorical_metadata(FEATURES, CATEGORICAL))
    return rows.select("subscriber_id", "batch", F.col("churn").alias("label"), features)


def churn_labeled_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled feature arrays; models read them with the plans declared categorical."""
    return labeled_examples(_model_rows(spark, tables_dir))


def churn_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subscribers per (batch, churn) with the share of the batch."""
    raw = subscribers(spark, tables_dir)
    # Rows equal in subscriber_id are copies, so distinct ids are distinct rows.
    rows = raw.select("subscriber_id", "batch", "churn").distinct()
    counts = rows.groupBy("batch", "churn").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("batch"))
    return counts.select("batch", "churn", "n", (F.col("n") / total).alias("share"))


def churn_rate_by_service_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per number of customer service calls over distinct subscribers."""
    raw = subscribers(spark, tables_dir)
    rows = raw.select("subscriber_id", "customer_service_calls", "churn").distinct()
    return rows.groupBy("customer_service_calls").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("churn"), F.lit(1))).alias("n_churn"),
    ).withColumn("churn_rate", F.col("n_churn") / F.col("n"))


def churn_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per state over distinct subscribers, the location view the model drops."""
    raw = subscribers(spark, tables_dir)
    rows = raw.select("subscriber_id", "state", "churn").distinct()
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("churn"), F.lit(1))).alias("n_churn"),
    ).withColumn("churn_rate", F.col("n_churn") / F.col("n"))


def churn_rate_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per combination of the two plan flags over valid subscribers (flags normalised)."""
    valid = validate_subscribers(subscribers(spark, tables_dir)).valid
    return valid.groupBy("international_plan", "voice_mail_plan").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("churn"), F.lit(1))).alias("n_churn"),
    ).withColumn("churn_rate", F.col("n_churn") / F.col("n"))


def _main_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_subscribers(subscribers(spark, tables_dir)).valid.where(F.col("batch") == "main")


def subscriber_split_80_20(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """'train' or 'test' per valid main subscriber, from subscriber_id and seed only."""
    rows = _main_valid(spark, tables_dir).select("subscriber_id")
    return sampling.assign_split(rows, ["subscriber_id"], seed, 0.8)


def churn_stratified_sample(spark: SparkSession, tables_dir: str, seed: int = STRATIFY_SEED) -> DataFrame:
    """All churners and about 388/2278 of the stayers of the valid main rows."""
    rows = _main_valid(spark, tables_dir).select("subscriber_id", "churn")
    return sampling.stratified_sample(rows, "churn", STRATIFIED_FRACTIONS, ["subscriber_id"], seed)


def churn_balanced_sample(spark: SparkSession, tables_dir: str, seed: int = BALANCE_SEED) -> DataFrame:
    """Every churn class of the valid main rows downsampled to the smallest class's size."""
    rows = _main_valid(spark, tables_dir).select("subscriber_id", "churn")
    return sampling.balance_classes(rows, "churn", ["subscriber_id"], seed)


# ---------------------------------------------------------------------------
# Trees


@dataclass
class ChurnModels:
    train: DataFrame
    test: DataFrame
    original: trees.DecisionTreeClassificationModel
    balanced: trees.DecisionTreeClassificationModel | None
    balanced_train: DataFrame | None


def prepared_main(spark: SparkSession, tables_dir: str, valid: DataFrame | None = None) -> DataFrame:
    """Labelled main-batch rows with their train/test split.

    ``valid`` is an already validated subscriber table; by default the input
    is validated here.
    """
    rows = model_table(valid) if valid is not None else _model_rows(spark, tables_dir)
    examples = labeled_examples(rows).where(F.col("batch") == "main")
    return sampling.assign_split(examples, ["subscriber_id"], SPLIT_SEED, 0.8)


def fit_churn_tree(train: DataFrame, depth: int = TREE_DEPTH):
    return trees.fit_tree(
        train, "features", "label", FEATURES,
        max_depth=depth, max_bins=TREE_BINS, seed=TREE_SEED, categorical=CATEGORICAL,
    )


def score(model, rows: DataFrame) -> DataFrame:
    return trees.predict(model, rows, "features", FEATURES, CATEGORICAL)


def fit_churn_models(spark: SparkSession, tables_dir: str, balanced: bool = True,
                     valid: DataFrame | None = None) -> ChurnModels:
    """Split first, then fit the original tree and (optionally) one on balanced train rows."""
    rows = prepared_main(spark, tables_dir, valid)
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    original = fit_churn_tree(train)
    bal_model = bal_train = None
    if balanced:
        counts = sampling.class_counts(train, "label")
        churners = counts.get(1.0, 0)
        stayers = counts.get(0.0, 0)
        fractions = {1.0: 1.0, 0.0: (churners / stayers) if stayers else 0.0}
        bal_train = sampling.stratified_sample(train, "label", fractions, ["subscriber_id"], TRAIN_BALANCE_SEED)
        bal_model = fit_churn_tree(bal_train)
    return ChurnModels(train, test, original, bal_model, bal_train)


def _test_predictions(models: ChurnModels) -> DataFrame:
    return score(models.original, models.test).select("subscriber_id", "label", "prediction")


def churn_tree_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and true churn for every test subscriber (original tree)."""
    return _test_predictions(fit_churn_models(spark, tables_dir, balanced=False))


def churn_tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original tree as a node table with training-row counts per node."""
    m = fit_churn_models(spark, tables_dir, balanced=False)
    return trees.tree_report(m.original, m.train, "features", "label", FEATURES).rules_frame(spark)


def churn_tree_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns the original tree splits on, with importance and first depth."""
    m = fit_churn_models(spark, tables_dir, balanced=False)
    return trees.tree_report(m.original, m.train, "features", "label", FEATURES).features_frame(spark)


CLASSES = [0.0, 1.0]


def churn_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted churn on the test rows, all four cells."""
    scored = _test_predictions(fit_churn_models(spark, tables_dir, balanced=False))
    return metrics.confusion_counts(scored, CLASSES)


def churn_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class tp, fp, fn, precision and recall on the test rows."""
    scored = _test_predictions(fit_churn_models(spark, tables_dir, balanced=False))
    return metrics.class_metrics(metrics.confusion_counts(scored, CLASSES))


def churn_overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and micro-averaged precision, recall and F1 on the test rows."""
    scored = _test_predictions(fit_churn_models(spark, tables_dir, balanced=False))
    return metrics.overall_metrics(scored)


def _comparison(name: str, scored: DataFrame) -> DataFrame:
    per_class = metrics.class_metrics(metrics.confusion_counts(scored, CLASSES))
    return per_class.select(
        F.lit(name).alias("model"),
        "label",
        (F.col("tp") + F.col("fn")).alias("n_actual"),
        (F.col("tp") + F.col("fp")).alias("n_predicted"),
        F.col("tp").alias("n_correct"),
        "precision",
        "recall",
    )


def churn_tree_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Original against class-balanced trees, judged on one shared test set.

    Validates and quarantines the input, splits before balancing, balances
    only training rows, fits both trees, writes each tree's nodes and split
    features, and writes the per-class comparison table.
    """
    out = out_dir or run_dir(spark, "churn_tree_job")
    # Validated once and written with the quarantine: every later step reads this table.
    valid = write_validated(validate_subscribers(subscribers(spark, tables_dir)), f"{out}/checked").valid
    m = fit_churn_models(spark, tables_dir, valid=valid)
    test = m.test.persist()
    for name, model, train in (("original", m.original, m.train), ("balanced", m.balanced, m.balanced_train)):
        rep = trees.tree_report(model, train, "features", "label", FEATURES)
        write_table(rep.rules_frame(spark), f"{out}/{name}/nodes")
        write_table(rep.features_frame(spark), f"{out}/{name}/features")
    parts = [
        _comparison("original", score(m.original, test).select("label", "prediction")),
        _comparison("balanced", score(m.balanced, test).select("label", "prediction")),
    ]
    result = write_table(parts[0].unionByName(parts[1]), f"{out}/comparison")
    test.unpersist()
    return result


def churn_holdout_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tree trained on every prepared main row, scoring every prepared final row.

    Also reports the holdout's per-class precision and recall.
    """
    rows = labeled_examples(_model_rows(spark, tables_dir))
    model = fit_churn_tree(rows.where(F.col("batch") == "main"))
    final = rows.where(F.col("batch") == "final")
    scored = score(model, final).select("subscriber_id", "label", "prediction")
    out = out_dir or run_dir(spark, "churn_holdout_scoring")
    result = write_table(scored, f"{out}/predictions")
    per_class = metrics.class_metrics(metrics.confusion_counts(result, CLASSES))
    write_table(per_class, f"{out}/class_metrics")
    return result


def churn_holdout_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class tp, fp, fn, precision and recall of the main-batch tree on the final batch."""
    rows = labeled_examples(_model_rows(spark, tables_dir))
    model = fit_churn_tree(rows.where(F.col("batch") == "main"))
    scored = score(model, rows.where(F.col("batch") == "final")).select("label", "prediction")
    return metrics.class_metrics(metrics.confusion_counts(scored, CLASSES))


def subscriber_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subscriber rows unfit for modelling, with the first failing column as reason."""
    return validate_subscribers(subscribers(spark, tables_dir)).quarantine


# ---------------------------------------------------------------------------
# Profiling


def _numeric(df: DataFrame) -> list[str]:
    return [name for _, name, _ in profile.numeric_columns(df, ("int", "double"))]


def subscriber_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of type int or double, with their position and type."""
    return profile.numeric_columns_frame(subscribers(spark, tables_dir), ("int", "double"))


def subscriber_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric column, all rows as stored."""
    df = subscribers(spark, tables_dir)
    return profile.column_profile(df, _numeric(df))


def subscriber_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns."""
    df = subscribers(spark, tables_dir)
    return profile.correlation_matrix(df, _numeric(df))


def subscriber_correlations_sampled(spark: SparkSession, tables_dir: str, seed: int = CORR_SAMPLE_SEED) -> DataFrame:
    """Correlations on a reproducible 10% sample of rows (chosen by seed and row values)."""
    df = subscribers(spark, tables_dir)
    sample = df.where(uniform(seed, *df.columns) < F.lit(0.10))
    return profile.correlation_matrix(sample, _numeric(df))


def subscriber_pruned_columns(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    """Which numeric columns to drop because an earlier kept column nearly duplicates them."""
    df = subscribers(spark, tables_dir)
    cols = _numeric(df)
    return profile.prune_correlated(profile.correlation_matrix(df, cols), cols, threshold)


def subscriber_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five distinct subscribers by id."""
    return profile.preview(subscribers(spark, tables_dir), "subscriber_id", 5)
