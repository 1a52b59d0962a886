"""Reproducible sampling and splitting.

Every decision is a comparison of :func:`tablewise.functions.uniform` - a
hash of a seed and the row's key - with a threshold.  The result depends only
on the key and the seed: not on partitioning, run, or which executor
recomputes a lost partition.  Give each stage its own seed; two stages on one
seed would make correlated choices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.hashing import uniform


def split_column(seed: int, keys: Sequence[Column | str], train_fraction: float,
                 names: tuple[str, str] = ("train", "test")) -> Column:
    """'train' for a share ``train_fraction`` of keys, the other name for the rest."""
    return F.when(uniform(seed, *keys) < F.lit(float(train_fraction)), F.lit(names[0])).otherwise(F.lit(names[1]))


def assign_split(df: DataFrame, keys: Sequence[str], seed: int, train_fraction: float,
                 out: str = "split", names: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Add a split column decided by ``keys`` and ``seed`` only."""
    return df.withColumn(out, split_column(seed, keys, train_fraction, names))


def bernoulli_sample(df: DataFrame, keys: Sequence[Column | str], seed: int, fraction: float) -> DataFrame:
    """Keep each key independently with probability ``fraction``; rows of a key go together."""
    return df.where(uniform(seed, *keys) < F.lit(float(fraction)))


def _class_fraction(label: str, fractions: Mapping[object, float]) -> Column:
    expr = None
    for value, frac in fractions.items():
        cond = F.col(label).isNull() if value is None else (F.col(label) == F.lit(value))
        expr = F.when(cond, F.lit(float(frac))) if expr is None else expr.when(cond, F.lit(float(frac)))
    return F.lit(0.0) if expr is None else expr.otherwise(F.lit(0.0))


def stratified_sample(df: DataFrame, label: str, fractions: Mapping[object, float],
                      keys: Sequence[str], seed: int) -> DataFrame:
    """Keep each row with its class's fraction; classes without a fraction are dropped."""
    return df.where(uniform(seed, *keys) < _class_fraction(label, fractions))


MAX_CLASSES = 10_000


def class_counts(df: DataFrame, label: str) -> dict[object, int]:
    """Rows per class, collected as a dict (bounded: refuses more than MAX_CLASSES classes)."""
    counts = df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes; not a class label")
    return {row[label]: row["count"] for row in counts}


def balance_classes(df: DataFrame, label: str, keys: Sequence[str], seed: int) -> DataFrame:
    """Downsample every class to about the size of the smallest one.

    Each row meets its class's count in a join, so there may be any number of
    classes; the smallest is kept whole.
    """
    counts = df.groupBy(F.col(label).alias("_class")).agg(F.count(F.lit(1)).alias("_n"))
    least = counts.agg(F.min("_n")).first()[0]
    if least is None:
        return df
    sized = df.join(counts, F.col(label).eqNullSafe(F.col("_class")))
    return sized.where(uniform(seed, *keys) < F.lit(float(least)) / F.col("_n")).select(df.columns)
