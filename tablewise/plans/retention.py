"""Churn models beyond the single tree: a forest, its use for retention offers,
and the choice of the tree's depth by cross-validation.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds
``subscribers.parquet``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.hashing import uniform_bucket
from tablewise.operators import metrics, trees
from tablewise.operators.ranking import running_totals
from tablewise.operators.validate import validate_subscribers, write_validated
from tablewise.plans import churn
from tablewise.session import run_dir, write_table

FOREST_TREES = 20
FOREST_DEPTH = 5
FOREST_SEED = 20

FOLDS = 5
FOLD_SEED = 505
DEPTHS = (1, 2, 3, 4, 5)
#: Fits that run side by side. Small fits leave most of a cluster idle.
PARALLEL_FITS = 5


def _checked(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Valid subscribers, written once beside those in quarantine."""
    return write_validated(validate_subscribers(churn.subscribers(spark, tables_dir)), f"{out}/checked").valid


def fit_churn_forest(train: DataFrame):
    return trees.fit_forest(
        train, "features", "label", churn.FEATURES, trees=FOREST_TREES, max_depth=FOREST_DEPTH, max_bins=churn.TREE_BINS,
        seed=FOREST_SEED, categorical=churn.CATEGORICAL,
    )


def churn_risk(model, rows: DataFrame) -> DataFrame:
    """``rows`` with the column risk: the model's churn probability."""
    return trees.class_probability(model, rows, "features", churn.FEATURES, churn.CATEGORICAL, out="risk")


def model_quality(name: str, scored: DataFrame) -> DataFrame:
    """One row for a model: confusion counts at probability 0.5, precision, recall and AUC of ``scored`` (label, risk)."""
    auc = metrics.auc(scored, "risk")
    counts = scored.agg(F.count(F.lit(1)).alias("n_test"), *metrics.binary_counts("label", F.col("risk") > 0.5).values())
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        F.lit(name).alias("model"), "n_test", "tp", "fp", "fn", "tn",
        metrics.share_or_zero(tp, tp + fp).alias("precision"), metrics.share_or_zero(tp, tp + fn).alias("recall"),
        F.lit(auc).cast("double").alias("auc"),
    )


def churn_forest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A random forest beside the single churn tree, both trained on the same rows and judged on the same test rows."""
    out = out_dir or run_dir(spark, "churn_forest_job")
    rows = churn.prepared_main(spark, tables_dir, _checked(spark, tables_dir, out))
    train, test = rows.where("split = 'train'").drop("split"), rows.where("split = 'test'").drop("split")
    models = {"tree": churn.fit_churn_tree(train), "forest": fit_churn_forest(train)}
    scored = [churn_risk(model, test).select(F.lit(name).alias("model"), "label", "risk") for name, model in models.items()]
    scored = write_table(scored[0].unionByName(scored[1]), f"{out}/scored")
    tree, forest = (model_quality(name, scored.where(F.col("model") == name)) for name in models)
    return write_table(tree.unionByName(forest), f"{out}/comparison")


def retention_list(scored: DataFrame) -> DataFrame:
    """Subscribers by falling risk: rank, subscriber_id, risk, label, and the churners caught up to each rank.

    ``scored`` has subscriber_id, risk and label.  Equal risks go by lower
    subscriber_id.
    """
    ranked = running_totals(
        scored.select("subscriber_id", "risk", "label"), [F.desc("risk"), F.asc("subscriber_id")],
        rank=F.lit(1), n_caught=(F.col("label") == 1).cast("int"),
    )
    return ranked.select("rank", "subscriber_id", "risk", "label", "n_caught")


def churn_retention_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The final batch ranked by churn risk, with the churners that a list of each length would catch."""
    out = out_dir or run_dir(spark, "churn_retention_job")
    rows = churn.labeled_examples(churn.model_table(_checked(spark, tables_dir, out)))
    model = fit_churn_forest(rows.where("batch = 'main'"))
    return write_table(retention_list(churn_risk(model, rows.where("batch = 'final'"))), f"{out}/ranked")


def _f1(counts: dict[str, int]) -> float:
    whole = 2 * counts["tp"] + counts["fp"] + counts["fn"]
    return 2 * counts["tp"] / whole if whole else 0.0


def _judged(models: dict[int, object], rows: DataFrame) -> dict[int, dict[str, int]]:
    """Confusion counts of each depth's tree on ``rows``, in one pass over them."""
    names = []
    for depth, model in models.items():
        rows = churn.score(model, rows).withColumnRenamed("prediction", f"depth_{depth}")
        names.append(f"depth_{depth}")
    cells: list[Column] = [F.struct(*metrics.binary_counts("label", F.col(name) == 1).values()).alias(name) for name in names]
    found = rows.agg(*cells).first()
    return {depth: found[name].asDict() for depth, name in zip(models, names)}


def cross_validated(rows: DataFrame) -> dict[tuple[int, int], dict[str, int]]:
    """Confusion counts of every (depth, fold): that fold scored by a tree trained on the others.

    ``rows`` has a fold column beside the labelled examples.
    """

    @inheritable_thread_target
    def fit(fold_and_depth: tuple[int, int]):
        fold, depth = fold_and_depth
        return churn.fit_churn_tree(rows.where(F.col("fold") != fold), depth)

    pairs = [(fold, depth) for fold in range(1, FOLDS + 1) for depth in DEPTHS]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        models = dict(zip(pairs, pool.map(fit, pairs)))
    found = {}
    for fold in range(1, FOLDS + 1):
        judged = _judged({depth: models[fold, depth] for depth in DEPTHS}, rows.where(F.col("fold") == fold))
        found |= {(depth, fold): counts for depth, counts in judged.items()}
    return found


def best_depth(found: dict[tuple[int, int], dict[str, int]]) -> int:
    """The depth with the highest F1 over its folds' summed counts, the smaller one on ties."""

    def quality(depth: int) -> float:
        return _f1({cell: sum(found[depth, fold][cell] for fold in range(1, FOLDS + 1)) for cell in ("tp", "fp", "fn")})

    return max(DEPTHS, key=lambda depth: (quality(depth), -depth))


def churn_cross_validation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose the tree's depth on five folds of the main batch, then judge the chosen tree on the final batch.

    Final rows take no part in training or choice.
    """
    out = out_dir or run_dir(spark, "churn_cross_validation_job")
    rows = churn.labeled_examples(churn.model_table(_checked(spark, tables_dir, out)))
    rows = rows.withColumn("fold", uniform_bucket(FOLD_SEED, FOLDS, "subscriber_id"))
    main = rows.where("batch = 'main'").persist()
    found = cross_validated(main)
    depth = best_depth(found)
    final = _judged({depth: churn.fit_churn_tree(main, depth)}, rows.where("batch = 'final'"))[depth]
    main.unpersist()
    judged = [(d, f"fold {fold}", counts) for (d, fold), counts in sorted(found.items())] + [(depth, "final", final)]
    cells = ("tp", "fp", "fn", "tn")
    result = spark.createDataFrame(
        [(d, on, sum(counts.values()), *(counts[c] for c in cells), _f1(counts)) for d, on, counts in judged],
        "max_depth int, evaluated_on string, n_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, f1 double",
    )
    return write_table(result.coalesce(1), f"{out}/evaluation")
