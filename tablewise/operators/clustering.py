"""K-means with seeded, partition-independent starts, written as DataFrame jobs.

Spark's k-means draws its random start with a partition-dependent sample, so
the same seed can give different clusters on differently split data.  Here
the start is the k points with the smallest seeded hash of their key, and
each Lloyd step is one distributed aggregation: every point finds its nearest
centre with a column expression (the k centres are literals, k x d numbers),
and per-cluster sums are combined map-side.  Only the k new centres return to
the driver between steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.hashing import uniform
from tablewise.functions.vectors import literal_vector, squared_distance

Centres = list[list[float]]


def nearest(point: Column | str, centres: Centres) -> Column:
    """struct(sq, cluster) of the nearest centre; ties go to the lower cluster."""
    p = F.col(point) if isinstance(point, str) else point
    candidates = [
        F.struct(squared_distance(p, literal_vector(c)).alias("sq"), F.lit(j).alias("cluster"))
        for j, c in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))


def assign(points: DataFrame, centres: Centres, point: str = "point") -> DataFrame:
    """Add cluster, distance and squared_distance to every point."""
    best = nearest(point, centres)
    return (
        points.withColumn("_best", best)
        .withColumn("cluster", F.col("_best.cluster").cast("int"))
        .withColumn("squared_distance", F.col("_best.sq"))
        .withColumn("distance", F.sqrt(F.col("_best.sq")))
        .drop("_best")
    )


def costs(assigned: DataFrame) -> DataFrame:
    """n_points, the sum of distances and the sum of squared distances."""
    return assigned.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("sum_distance"),
        F.coalesce(F.sum("squared_distance"), F.lit(0.0)).alias("sum_squared_distance"),
    )


def seeded_start(points: DataFrame, k: int, seed: int, key: str, point: str = "point") -> Centres:
    """The points of the k keys with the smallest seeded hash (a top-k, not a sort)."""
    rows = points.select(point, uniform(seed, key).alias("_u"), key).orderBy("_u", key).limit(k).collect()
    if len(rows) < k:
        raise ValueError(f"need at least {k} points, found {len(rows)}")
    return [list(map(float, r[point])) for r in rows]


def lowest_key_start(points: DataFrame, k: int, key: str, point: str = "point") -> Centres:
    """The points of the k smallest keys, as clusters 0..k-1 in key order."""
    rows = points.select(point, key).orderBy(key).limit(k).collect()
    return [list(map(float, r[point])) for r in rows]


def lloyd_step(points: DataFrame, centres: Centres, point: str = "point") -> tuple[Centres, list[int]]:
    """One Lloyd iteration: new centres (old centre kept when a cluster is empty) and sizes.

    A single global aggregation of k counts and k x d conditional sums: each
    partition reduces its points to one row, so the step needs no shuffle.
    """
    k, d = len(centres), len(centres[0])
    assigned = points.select(nearest(point, centres).cluster.alias("_c"), F.col(point).alias("_p"))
    aggs = []
    for j in range(k):
        mine = F.col("_c") == F.lit(j)
        aggs.append(F.count(F.when(mine, F.lit(1))).alias(f"n{j}"))
        aggs += [F.sum(F.when(mine, F.col("_p")[i])).alias(f"s{j}_{i}") for i in range(d)]
    row = assigned.agg(*aggs).collect()[0]
    new = [list(c) for c in centres]
    sizes = [int(row[f"n{j}"]) for j in range(k)]
    for j in range(k):
        if sizes[j]:
            new[j] = [row[f"s{j}_{i}"] / sizes[j] for i in range(d)]
    return new, sizes


def fit_kmeans(points: DataFrame, start: Centres, max_iter: int = 10, tol: float = 1e-4,
               point: str = "point") -> tuple[Centres, int]:
    """Lloyd's algorithm from ``start``; stops after ``max_iter`` steps or when no centre moves by tol."""
    centres = [list(c) for c in start]
    steps = 0
    for _ in range(max_iter):
        new, _ = lloyd_step(points, centres, point)
        steps += 1
        moved = max(sum((a - b) ** 2 for a, b in zip(x, y)) ** 0.5 for x, y in zip(new, centres))
        centres = new
        if moved <= tol:
            break
    return centres, steps


def centres_frame(spark, centres: Centres, sizes: Sequence[int] | None = None) -> DataFrame:
    rows = [(j, [float(v) for v in c], int(sizes[j]) if sizes else None) for j, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, n_points bigint")
