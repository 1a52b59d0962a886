"""K-means: nearest-centre assignment, cost laws, stability and recovery."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablewise.operators import clustering
from tablewise.plans import flowers


def test_assignment_is_nearest_with_low_ties(spark):
    pts = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.0])], "line_no long, point array<double>")
    centres = [[0.0, 0.0], [2.0, 0.0], [0.0, 0.0]]
    got = {r["line_no"]: (r["cluster"], r["distance"]) for r in clustering.assign(pts, centres).collect()}
    assert got[1] == (0, 0.0)
    assert got[2] == (0, 1.0)
    assert got[3] == (1, 0.0)


def test_recovers_separated_blobs(spark):
    rng = random.Random(3)
    rows = []
    for c, (x, y) in enumerate([(0, 0), (10, 0), (0, 10)]):
        for i in range(60):
            rows.append((c * 100 + i, [x + rng.gauss(0, 0.3), y + rng.gauss(0, 0.3)], c))
    pts = spark.createDataFrame(rows, "line_no long, point array<double>, truth int")
    start = clustering.lowest_key_start(pts.where(F.col("line_no") % 100 == 0), 3, "line_no")
    centres, _ = clustering.fit_kmeans(pts, start, 10)
    assigned = clustering.assign(pts, centres)
    pairs = assigned.select("cluster", "truth").distinct().collect()
    assert len(pairs) == 3


def test_fit_is_partition_independent_and_lowers_cost(spark, sf001):
    pts = flowers.points(spark, sf001)
    start = clustering.seeded_start(pts, 3, flowers.SEED, "line_no")
    start2 = clustering.seeded_start(pts.repartition(7), 3, flowers.SEED, "line_no")
    assert start == start2
    centres, _ = clustering.fit_kmeans(pts, start, 10)
    centres2, _ = clustering.fit_kmeans(pts.repartition(5), start2, 10)
    for a, b in zip(centres, centres2):
        assert max(abs(x - y) for x, y in zip(a, b)) < 1e-9
    final = clustering.costs(clustering.assign(pts, centres)).collect()[0]
    initial = clustering.costs(clustering.assign(pts, start)).collect()[0]
    assert final["sum_squared_distance"] <= initial["sum_squared_distance"]
    assert final["sum_distance"] ** 2 <= final["n_points"] * final["sum_squared_distance"] + 1e-6


def test_kmeans_fit_and_probe_agree(spark, sf001):
    fit = flowers.flower_kmeans_fit(spark, sf001).collect()
    n = flowers.points(spark, sf001).count()
    assert sum(r["n_points"] for r in fit) == n
    probe = flowers.flower_probe_point_cluster(spark, sf001).collect()[0]
    centre = {r["cluster"]: r["center"] for r in fit}[probe["cluster"]]
    assert centre == probe["center"]
    dists = {r["cluster"]: sum((a - b) ** 2 for a, b in zip(flowers.PROBE, r["center"])) for r in fit}
    assert min(dists.values()) == dists[probe["cluster"]]


def test_clustering_job_assigns_nearest(spark, sf0001):
    rows = flowers.flower_clustering_job(spark, sf0001)
    assert rows.count() == flowers.points(spark, sf0001).count()
    assert rows.where((F.col("cluster") < 0) | (F.col("cluster") > 2)).count() == 0


def test_restarts_mark_lowest_cost(spark, sf0001):
    rows = flowers.flower_kmeans_restarts(spark, sf0001).collect()
    assert len(rows) == len(flowers.RESTART_SEEDS)
    best = [r for r in rows if r["best"]]
    assert len(best) == 1
    assert best[0]["sum_squared_distance"] == min(r["sum_squared_distance"] for r in rows)
    assert all(1 <= r["iterations"] <= flowers.MAX_ITER for r in rows)


def test_other_widths_are_quarantined_with_their_text(spark, sf001, scratch):
    flowers.flower_clustering_job(spark, sf001, f"{scratch}/job")
    quarantine = {row["line_no"]: row for row in spark.read.parquet(f"{scratch}/job/quarantine").collect()}
    lines = {row["line_no"]: row["line"] for row in spark.read.parquet(f"{sf001}/flower_lines.parquet").collect()}
    unreadable = {row["line_no"] for row in flowers.flower_lines_quarantine(spark, sf001).collect()}
    assert any(row["reason"] == "not four values" for row in quarantine.values()) and unreadable < set(quarantine)
    assert all(row["line"] == lines[line_no] and row["reason"] for line_no, row in quarantine.items())
    headers = sum("sepallength" in (line or "") for line in lines.values())
    assert len(quarantine) + flowers.points(spark, sf001).count() + headers == len(lines)
