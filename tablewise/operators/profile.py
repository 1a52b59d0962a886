"""Column profiling: numeric column discovery, summary statistics, pairwise
correlations, redundancy pruning, duplicate reports and previews.

Statistics are computed in one aggregation per table (map-side partial
aggregates, a single-row final merge); only the small result - one row per
column or per column pair - is reshaped afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numeric_columns(df: DataFrame, types: Sequence[str] = ("int", "double")) -> list[tuple[int, str, str]]:
    """``(position, name, type)`` of the columns whose simple type is in ``types``."""
    return [
        (i, f.name, f.dataType.simpleString())
        for i, f in enumerate(df.schema.fields)
        if f.dataType.simpleString() in types
    ]


def numeric_columns_frame(df: DataFrame, types: Sequence[str] = ("int", "double"), with_type: bool = True) -> DataFrame:
    """The schema scan of :func:`numeric_columns` as a DataFrame."""
    spark = df.sparkSession
    rows = numeric_columns(df, types)
    if with_type:
        return spark.createDataFrame(rows, "position int, column_name string, data_type string")
    return spark.createDataFrame([(p, n) for p, n, _ in rows], "position int, column_name string")


def column_profile(df: DataFrame, cols: Sequence[str] | None = None, with_type: bool = True) -> DataFrame:
    """One row per column: name, [type], non-null count, mean, sample stddev, min, max.

    All statistics come from one aggregation; values are doubles.
    """
    spec = [(i, n, t) for i, n, t in numeric_columns(df)] if cols is None else [
        (i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields) if f.name in cols
    ]
    aggs = []
    for _, name, _ in spec:
        x = F.col(name).cast("double")
        aggs += [
            F.count(x).alias(f"{name}__n"),
            F.avg(x).alias(f"{name}__mean"),
            F.stddev_samp(x).alias(f"{name}__sd"),
            F.min(x).alias(f"{name}__min"),
            F.max(x).alias(f"{name}__max"),
        ]
    wide = df.agg(*aggs)
    fields = [
        F.struct(
            F.lit(pos).alias("_pos"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.col(f"{name}__n").alias("n"),
            F.col(f"{name}__mean").alias("mean"),
            F.col(f"{name}__sd").alias("stddev"),
            F.col(f"{name}__min").alias("min"),
            F.col(f"{name}__max").alias("max"),
        )
        for pos, name, dtype in spec
    ]
    out = wide.select(F.inline(F.array(*fields)))
    keep = ["column_name", "data_type"] if with_type else ["column_name"]
    return out.orderBy("_pos").select(*keep, "n", "mean", "stddev", "min", "max")


_MOMENTS = "i int, j int, n bigint, mean_a double, mean_b double, m2_a double, m2_b double, c double"


def _pairwise_moments(k: int):
    """Per-partition pairwise co-moments of k columns, over rows where both are non-null.

    Each Arrow batch is reduced with matrix products on values shifted by the
    batch mean (for precision), and batches are combined with the parallel
    (Chan) update, so a partition yields k*k rows however many rows it holds.
    """

    def run(batches):
        import numpy as np
        import pandas as pd

        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            if x.shape[0] == 0:
                continue
            present = ~np.isnan(x)
            m = present.astype(np.float64)
            with np.errstate(invalid="ignore", divide="ignore"):
                shift = np.where(present.any(axis=0), np.nanmean(np.where(present, x, np.nan), axis=0), 0.0)
            y = np.where(present, x - shift, 0.0)
            n = m.T @ m
            sa = y.T @ m
            sb = sa.T
            qa = (y * y).T @ m
            pab = y.T @ y
            with np.errstate(invalid="ignore", divide="ignore"):
                ma = np.where(n > 0, sa / n, 0.0)
                mb = np.where(n > 0, sb / n, 0.0)
            m2a = qa - sa * ma
            m2b = qa.T - sb * mb
            cab = pab - sa * mb
            cur = (n, ma + shift[:, None], mb + shift[None, :], m2a, m2b, cab)
            if acc is None:
                acc = cur
                continue
            n1, a1, b1, m2a1, m2b1, c1 = acc
            n2, a2, b2, m2a2, m2b2, c2 = cur
            tot = n1 + n2
            with np.errstate(invalid="ignore", divide="ignore"):
                w = np.where(tot > 0, n1 * n2 / tot, 0.0)
                da, db = a2 - a1, b2 - b1
                a = np.where(tot > 0, a1 + da * np.where(tot > 0, n2 / tot, 0.0), 0.0)
                b = np.where(tot > 0, b1 + db * np.where(tot > 0, n2 / tot, 0.0), 0.0)
            acc = (tot, a, b, m2a1 + m2a2 + da * da * w, m2b1 + m2b2 + db * db * w, c1 + c2 + da * db * w)
        if acc is None:
            return
        n, a, b, m2a, m2b, c = acc
        ii, jj = np.nonzero(n > 0)
        yield pd.DataFrame({
            "i": ii.astype("int32"), "j": jj.astype("int32"), "n": n[ii, jj].astype("int64"),
            "mean_a": a[ii, jj], "mean_b": b[ii, jj], "m2_a": m2a[ii, jj], "m2_b": m2b[ii, jj], "c": c[ii, jj],
        })

    return run


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered column pair, over rows where both are non-null.

    One scan: every partition reduces its rows to k*k co-moments (see
    :func:`_pairwise_moments`), and the per-partition moments - a table of
    partitions x k^2 rows, independent of the row count - are merged exactly
    with grouped sums around the global means.  r is null when fewer than two
    rows pair up or either column is constant over them.
    """
    cols = list(cols)
    spark = df.sparkSession
    parts = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).mapInPandas(
        _pairwise_moments(len(cols)), _MOMENTS
    )
    pair = Window.partitionBy("i", "j")
    total = F.sum("n").over(pair)
    centred = (
        parts.withColumn("_ga", F.sum(F.col("n") * F.col("mean_a")).over(pair) / total)
        .withColumn("_gb", F.sum(F.col("n") * F.col("mean_b")).over(pair) / total)
        .withColumn("_da", F.col("mean_a") - F.col("_ga"))
        .withColumn("_db", F.col("mean_b") - F.col("_gb"))
    )
    merged = centred.groupBy("i", "j").agg(
        F.sum("n").alias("n_pairs"),
        F.sum(F.col("m2_a") + F.col("n") * F.col("_da") * F.col("_da")).alias("_sxx"),
        F.sum(F.col("m2_b") + F.col("n") * F.col("_db") * F.col("_db")).alias("_syy"),
        F.sum(F.col("c") + F.col("n") * F.col("_da") * F.col("_db")).alias("_sxy"),
    )
    grid = spark.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "i int, j int, col_a string, col_b string",
    )
    defined = (F.col("n_pairs") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    r = F.when(defined & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        defined, F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))
    )
    # Both sides hold at most k^2 rows.
    return (
        grid.join(F.broadcast(merged), ["i", "j"], "left")
        .select("i", "j", "col_a", "col_b", F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
                r.alias("r"))
        .orderBy("i", "j")
        .drop("i", "j")
    )


def prune_correlated(corr: DataFrame, cols: Sequence[str], threshold: float = 0.95) -> DataFrame:
    """Walk columns in order; drop b when an earlier kept column a has |r(a, b)| >= threshold.

    The walk is sequential over the k x k matrix, which is bounded by the
    schema width, so the matrix is collected once (k^2 numbers) and walked on
    the driver.
    """
    r = {(row["col_a"], row["col_b"]): row["r"] for row in corr.collect()}
    kept: list[str] = []
    rows = []
    for b in cols:
        cause = next((a for a in kept if r.get((a, b)) is not None and abs(r[(a, b)]) >= threshold), None)
        if cause is None:
            kept.append(b)
        rows.append((b, cause is None, cause))
    return corr.sparkSession.createDataFrame(rows, "column_name string, kept boolean, dropped_for string")


def any_null(cols: Sequence[str]) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, n_rows, n_distinct, n_repeated, n_null_rows.

    One shuffle: rows are grouped on all columns (nulls equal), with map-side
    partial counts, then the group counts are summed.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"), any_null(cols).alias("_null"))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_c"))), F.lit(0)).cast("bigint").alias("n_null_rows"),
    ).select(
        "table_name",
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        "n_null_rows",
    )


def preview(df: DataFrame, key: str, n: int = 5, oversample: int = 16) -> DataFrame:
    """The first ``n`` distinct rows by ``key`` ascending, numbered from 1.

    The ``n * oversample`` smallest key values (repeats included) come from a
    distributed top-k, with no shuffle of the table; when they hold at least
    ``n`` distinct keys those are exactly the ``n`` smallest.  Only if repeats
    crowd them out is the key column de-duplicated in full.  The chosen keys
    (at most ``n``) are broadcast back to fetch and de-duplicate their rows.
    """
    spark = df.sparkSession
    keys = df.select(key).where(F.col(key).isNotNull())
    smallest = [r[0] for r in keys.orderBy(key).limit(n * oversample).collect()]
    candidates = sorted(set(smallest))
    if len(candidates) < n and len(smallest) == n * oversample:
        candidates = [r[0] for r in keys.distinct().orderBy(key).limit(n).collect()]
    chosen = candidates[:n]
    top = spark.createDataFrame([(k,) for k in chosen], df.select(key).schema)
    rows = df.join(F.broadcast(top), key).distinct()
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in [key, *[c for c in df.columns if c != key]]])
    return rows.select(F.row_number().over(w).cast("int").alias("row_number"), *df.columns).where(
        F.col("row_number") <= n
    )
