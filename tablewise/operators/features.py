"""Feature preparation: label indexing, feature packing and labelled examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.joins import spread_join


def label_index(df: DataFrame, col: str) -> DataFrame:
    """``(value, n, label)``: values ranked by falling count, ties by the value as text.

    The most frequent value gets 0.0.  Text order puts '10' before '9', as
    frequency-ordered string indexers do.  The ranking runs on the per-value
    counts, whose size is the label's cardinality, not the data's.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.col(col).cast("string").asc())
    return counts.select(col, "n", (F.row_number().over(w) - 1).cast("double").alias("label"))


def with_label(df: DataFrame, index: DataFrame, col: str, out: str = "label") -> DataFrame:
    """Add the label of ``col`` from a :func:`label_index` table (null for values that it lacks)."""
    return spread_join(df, index.select(col, F.col("label").alias(out)), col, "left")


def with_value(df: DataFrame, index: DataFrame, col: str, label: str = "prediction", out: str = "predicted") -> DataFrame:
    """Add the value of ``col`` that a label stands for, from the same table."""
    return spread_join(df, index.select(F.col("label").alias(label), F.col(col).alias(out)), label, "left")


def pack_features(cols: Sequence[str]) -> Column:
    """The given columns as one array<double>, in list order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def categorical_metadata(names: Sequence[str], categorical: dict[int, int]) -> dict:
    """ML attribute metadata declaring ``categorical`` positions (position -> value count)."""
    nominal = [
        {"idx": i, "name": names[i], "vals": [str(v) for v in range(n)]} for i, n in sorted(categorical.items())
    ]
    numeric = [{"idx": i, "name": n} for i, n in enumerate(names) if i not in categorical]
    attrs: dict = {}
    if nominal:
        attrs["nominal"] = nominal
    if numeric:
        attrs["numeric"] = numeric
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(names)}}


def to_ml_vector(df: DataFrame, array_col: str, names: Sequence[str],
                 categorical: dict[int, int] | None = None, out: str = "vector") -> DataFrame:
    """Add an ML vector column built from an array<double>, with attribute metadata."""
    vec = df.withColumn(out, array_to_vector(F.col(array_col)))
    return vec.withMetadata(out, categorical_metadata(names, categorical or {}))
