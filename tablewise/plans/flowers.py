"""Flower measurements: ingest the concatenated text files, then cluster.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds
``flower_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.text import strip_outer
from tablewise.operators import clustering
from tablewise.session import report, run_dir, write_table
from tablewise.sources.lines import Parsed, also_required, parse_flower_lines, write_parsed
from tablewise.sources.tables import read_table

K = 3
MAX_ITER = 10
WIDTH = 4
SEED = 31
# The standard probe flower: sepal length, sepal width, petal length, petal width (cm).
PROBE = [5.1, 3.5, 1.4, 0.2]


def _parsed(spark: SparkSession, tables_dir: str):
    return parse_flower_lines(read_table(spark, tables_dir, "flower_lines"))


def flower_lines_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Points from the measurement lines; writes points and quarantine, reports the counts."""
    parsed, headers = _parsed(spark, tables_dir)
    out = out_dir or run_dir(spark, "flower_lines_ingest")
    points, quarantine, _ = write_parsed(parsed, f"{out}/lines")
    report(spark, f"{out}/report", headers=headers.count(), valid=points.count(), invalid=quarantine.count())
    return points


def flower_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement lines that cannot be read (blank, 'NA', too few fields), with the reason."""
    parsed, _ = _parsed(spark, tables_dir)
    return parsed.quarantine


def flower_point_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed points counted by number of values."""
    parsed, _ = _parsed(spark, tables_dir)
    return parsed.rows.groupBy(F.size("point").cast("int").alias("width")).agg(F.count(F.lit(1)).alias("n_points"))


def measured_lines(spark: SparkSession, tables_dir: str, out: str) -> Parsed:
    """Four-value points, and all other lines in quarantine, parsed once and written under ``out``."""
    parsed, _ = _parsed(spark, tables_dir)
    return write_parsed(also_required(parsed, F.size("point") == WIDTH, "not four values"), f"{out}/lines")


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-value points; lines without one are quarantined in the shared folder."""
    return measured_lines(spark, tables_dir, run_dir(spark, "flower_points")).rows


def _fixed_centres(pts: DataFrame):
    return clustering.lowest_key_start(pts, K, "line_no")


def flower_assign_fixed_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest of the first three points (by line_no) for every point, with the distance."""
    pts = points(spark, tables_dir)
    return clustering.assign(pts, _fixed_centres(pts)).select("line_no", "cluster", "distance", "squared_distance")


def flower_costs_fixed_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of distances and sum of squared distances to the first three points."""
    pts = points(spark, tables_dir)
    return clustering.costs(clustering.assign(pts, _fixed_centres(pts)))


def fit(spark: SparkSession, tables_dir: str, seed: int = SEED, pts: DataFrame | None = None):
    """Points cached for the Lloyd passes, the start and the fitted centres."""
    pts = (points(spark, tables_dir) if pts is None else pts).persist()
    start = clustering.seeded_start(pts, K, seed, "line_no")
    centres, _ = clustering.fit_kmeans(pts, start, MAX_ITER)
    return pts, start, centres


RESTART_SEEDS = (31, 32, 33, 34, 35)


def flower_kmeans_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means from several seeded starts; the run with the lowest final cost is marked best.

    One random start can merge two flower groups; the lowest sum of squared
    distances over a few starts guards against that.  Points are parsed and
    cached once for all runs.
    """
    pts = points(spark, tables_dir).persist()
    runs = []
    for seed in RESTART_SEEDS:
        start = clustering.seeded_start(pts, K, seed, "line_no")
        centres, steps = clustering.fit_kmeans(pts, start, MAX_ITER)
        cost = clustering.costs(clustering.assign(pts, centres)).collect()[0]["sum_squared_distance"]
        runs.append((seed, steps, float(cost), [[float(v) for v in c] for c in centres]))
    pts.unpersist()
    best = min(runs, key=lambda r: (r[2], r[0]))[0]
    return spark.createDataFrame(
        [(seed, steps, cost, seed == best, centres) for seed, steps, cost, centres in runs],
        "seed int, iterations int, sum_squared_distance double, best boolean, centers array<array<double>>",
    )


def flower_kmeans_fit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three fitted centres with the number of points nearest to each; the model is saved."""
    pts, _, centres = fit(spark, tables_dir)
    sizes = clustering.assign(pts, centres).groupBy("cluster").count().collect()
    by = {r["cluster"]: r["count"] for r in sizes}
    frame = clustering.centres_frame(spark, centres, [by.get(j, 0) for j in range(K)])
    out = out_dir or run_dir(spark, "flower_kmeans_fit")
    result = write_table(frame, f"{out}/model")
    pts.unpersist()
    return result


def flower_cluster_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of each recorded kind in each fitted cluster, with the share of the kind's points.

    The kind is the last field of a line.  It has no part in the clustering,
    so the table shows whether the clusters find the kinds.
    """
    pts, _, centres = fit(spark, tables_dir)
    kinds = read_table(spark, tables_dir, "flower_lines").select(
        "line_no", strip_outer(F.substring_index("line", ",", -1)).alias("kind")
    )
    found = clustering.assign(pts, centres).select("line_no", "cluster").join(kinds, "line_no")
    counts = [F.count_if(F.col("cluster") == j).alias(f"n_{j}") for j in range(K)]
    per_kind = found.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), *counts)
    cells = F.array(*(F.struct(F.lit(j).alias("cluster"), F.col(f"n_{j}").alias("n_points")) for j in range(K)))
    result = write_table(
        per_kind.select("kind", "n", F.inline(cells)).select(
            "kind", "cluster", "n_points", (F.col("n_points") / F.col("n")).alias("share")
        ),
        run_dir(spark, "flower_cluster_kinds"),
    )
    pts.unpersist()
    return result


def _probe_row(centres):
    best = min(range(len(centres)), key=lambda j: (sum((a - b) ** 2 for a, b in zip(PROBE, centres[j])), j))
    dist = sum((a - b) ** 2 for a, b in zip(PROBE, centres[best])) ** 0.5
    return best, centres[best], dist


def flower_probe_point_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, centre and distance of the probe flower under the fitted model."""
    pts, _, centres = fit(spark, tables_dir)
    pts.unpersist()
    probe = spark.createDataFrame([(PROBE,)], "point array<double>")
    assigned = clustering.assign(probe, centres)
    lookup = clustering.centres_frame(spark, centres).select("cluster", "center")
    return assigned.join(F.broadcast(lookup), "cluster").select("cluster", "center", "distance")


def flower_clustering_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, cluster and assign every point; writes centres and quarantine, reports both costs
    and the probe point's cluster."""
    out = out_dir or run_dir(spark, "flower_clustering_job")
    parsed = measured_lines(spark, tables_dir, out)
    write_table(parsed.quarantine, f"{out}/quarantine")
    pts, start, centres = fit(spark, tables_dir, pts=parsed.rows)
    write_table(clustering.centres_frame(spark, centres), f"{out}/centres")
    assigned = write_table(clustering.assign(pts, centres).select("line_no", "cluster", "distance", "squared_distance"),
                           f"{out}/assignments")
    cost = clustering.costs(assigned).collect()[0]
    start_cost = clustering.costs(clustering.assign(pts, start)).collect()[0]
    probe_cluster, _, probe_distance = _probe_row(centres)
    report(
        spark, f"{out}/report",
        sum_distance=cost["sum_distance"],
        sum_squared_distance=cost["sum_squared_distance"],
        start_sum_squared_distance=start_cost["sum_squared_distance"],
        probe_cluster=probe_cluster,
        probe_distance=probe_distance,
    )
    pts.unpersist()
    return assigned.select("line_no", "cluster", "distance")
