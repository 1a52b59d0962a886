"""Approximate nearest neighbours by balanced posting lists.

Centroids come from a bounded sample, by splitting it evenly until all parts
are small.  A neighbour graph over the centroids finds those next to a vector.
Vectors near a boundary go to several lists.  A query visits the lists whose
centroids are not much farther than its closest one.  How much farther is
measured on the table itself: a few queries are compared with all vectors, and
the lists that hold their true neighbours tell how far to go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import materialised, table

#: Vectors that centroids are fitted on, at most.
SAMPLE = 40_000

#: Vectors in a posting list, about, and the most lists there are.
LIST_SIZE, LISTS = 200, 8192

#: A vector is also put into lists at most so much farther than its closest one, up to so many lists in all.
CLOSURE, COPIES = 1.15, 4

#: A query visits so many lists at least, and all within the distance ratio that finds this share of true neighbours.
VISITS, RECALL = 32, 0.95

#: Queries, at most, that the ratio is measured on.
TRIALS = 256

#: Rows of a list, and of its queries, that one task compares at a time. Longer lists are split.
BLOCK = 4096


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, their neighbours, and the centroids where every search begins."""

    centroids: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the ``width`` closest centroids of each vector, closest first."""
        width = min(width, len(self.centroids))
        found = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        best = self._closest(vectors, found, width)
        while True:
            around = self.neighbours[best[0][:, :8]].reshape(len(vectors), -1)
            better = self._closest(vectors, np.hstack([best[0], around]), width)
            if np.array_equal(better[0], best[0]):
                return best
            best = better

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distances of each vector to every centroid."""
        centroids = self.centroids.astype(np.float64)
        gaps = (vectors**2).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(1)
        return np.sqrt(np.maximum(gaps, 0))

    def _closest(self, vectors: np.ndarray, candidates: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.sort(candidates, 1)
        gaps = np.einsum("qcd,qcd->qc", d := self.centroids[candidates] - vectors[:, None], d)
        gaps[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = np.inf
        order = np.argsort(gaps, 1, kind="stable")[:, :width]
        return np.take_along_axis(candidates, order, 1), np.sqrt(np.take_along_axis(gaps, order, 1))


def split_evenly(points: np.ndarray, most: int, seed: int = 7) -> list[np.ndarray]:
    """Parts of ``points`` of at most ``most`` rows, halved again and again along the line between two centres."""
    random, parts, done = np.random.default_rng(seed), [points], []
    while parts:
        part = parts.pop()
        if len(part) <= most:
            done.append(part)
            continue
        a, b = part[random.choice(len(part), 2, replace=False)]
        for _ in range(8):
            side = (part - (a + b) / 2) @ (a - b)
            order = np.argsort(side, kind="stable")
            half = len(part) // 2
            a, b = part[order[half:]].mean(0), part[order[:half]].mean(0)
        parts += [part[order[:half]], part[order[half:]]]
    return done


def fit_centroids(vectors: DataFrame, count: int, sample: int = SAMPLE) -> CentroidGraph:
    """Centroids of about :data:`LIST_SIZE` vectors each, learned from at most about ``sample`` of ``count`` vectors."""
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= 1_000_000 * min(1.0, sample / count))
    points = np.stack(drawn.orderBy("vec_id").select("vector").toPandas()["vector"].to_numpy()).astype(np.float32)
    # Repeated vectors would make lists with the same centroid.
    points = np.unique(points, axis=0)
    lists = max(1, min(LISTS, count // LIST_SIZE, len(points) // 4))
    centroids = np.unique(np.stack([p.mean(0) for p in split_evenly(points, -(-len(points) // lists))]), axis=0)
    random = np.random.default_rng(11)
    entries = np.sort(random.choice(len(centroids), min(32, len(centroids)), replace=False))
    near = []
    for block in np.array_split(centroids, -(-len(centroids) // 512)):
        gaps = (centroids**2).sum(1) - 2 * block @ centroids.T
        near.append(np.argsort(gaps, 1)[:, 1:17])
    far = random.integers(0, len(centroids), (len(centroids), 4))
    return CentroidGraph(centroids, np.hstack([np.concatenate(near), far]), entries)


def usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """vec_id and vector of the rows that can be compared: not null, zero or holding null or non-finite numbers."""
    vector = F.col(column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.select(F.col(key).cast("long").alias("vec_id"), vector.alias("vector"))
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return found.where(vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0))


def _listed(vectors: DataFrame, graph: CentroidGraph) -> DataFrame:
    """A row for each vector and each list that stores it."""
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.iloc[start : start + 512]
                numbers, gaps = shared.value.search(np.stack(part["vector"].to_numpy()).astype(np.float32), COPIES)
                row, column = np.nonzero(gaps <= CLOSURE * gaps[:, :1] + 1e-6)
                yield part.iloc[row].assign(list=numbers[row, column])

    return vectors.mapInPandas(lists, "vec_id long, vector array<double>, list long")


def _visited(queries: DataFrame, graph: CentroidGraph, ratio: float) -> DataFrame:
    """A row for each query and each list it visits: the closest ones, and all within ``ratio`` of the closest."""
    shared = queries.sparkSession.sparkContext.broadcast(graph)

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.iloc[start : start + 64]
                gaps = shared.value.distances(np.stack(part["vector"].to_numpy()))
                ordered = np.sort(gaps, 1)
                least = ordered[:, min(VISITS, gaps.shape[1]) - 1]
                row, column = np.nonzero(gaps <= np.maximum(least, ratio * ordered[:, 0] + 1e-6)[:, None])
                yield part.iloc[row].assign(list=column)

    return queries.mapInPandas(lists, "vec_id long, vector array<double>, list long")


def true_neighbours(vectors: DataFrame, ids: np.ndarray, points: np.ndarray, k: int) -> DataFrame:
    """trial (a row number of ``points``) and vec_id of the ``k`` nearest vectors, from comparing all."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, points))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, points = shared.value
        best, found = np.full((len(ids), k), np.inf), np.zeros((len(ids), k), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start : start + BLOCK]
                own, stored = part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy())
                gaps = (points**2).sum(1)[:, None] - 2 * points @ stored.T + (stored**2).sum(1)
                gaps[ids[:, None] == own] = np.inf
                gaps, own = np.hstack([best, gaps]), np.hstack([found, np.broadcast_to(own, gaps.shape)])
                order = np.argpartition(gaps, k - 1, 1)[:, :k]
                best, found = np.take_along_axis(gaps, order, 1), np.take_along_axis(own, order, 1)
        trial, column = np.nonzero(np.isfinite(best))
        yield pd.DataFrame({"trial": trial, "vec_id": found[trial, column], "gap": best[trial, column]})

    rank = F.row_number().over(Window.partitionBy("trial").orderBy("gap", "vec_id"))
    found = vectors.mapInPandas(compared, "trial long, vec_id long, gap double")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("trial", "vec_id")


def measured_ratio(vectors: DataFrame, queries: DataFrame, index: DataFrame, graph: CentroidGraph, k: int) -> float:
    """The distance ratio within which lists hold :data:`RECALL` of the true neighbours of some of the ``queries``."""
    trials = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS).toPandas()
    if trials.empty:
        return 1.0
    points = np.stack(trials["vector"].to_numpy())
    true = true_neighbours(vectors, trials["vec_id"].to_numpy(), points, k)
    # At most COPIES rows for each of the TRIALS * k neighbours.
    held = index.select("vec_id", "list").join(F.broadcast(true), "vec_id").toPandas()
    if held.empty:
        return 1.0
    gaps = graph.distances(points)
    ratios = gaps / np.maximum(gaps.min(1, keepdims=True), 1e-9)
    held["ratio"] = ratios[held["trial"], held["list"]]
    needed = held.groupby(["trial", "vec_id"])["ratio"].min()
    return float(np.quantile(needed, RECALL, method="higher"))


def _block(key: str, blocks: str) -> F.Column:
    return F.pmod(F.xxhash64(key, F.lit(3)), F.col(blocks))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for every row of ``queries``, by Euclidean distance.

    Both tables have a ``key`` and a ``column`` of numbers.  A query never
    finds rows of its own key.  Null or zero vectors, those with null or
    non-finite components, and those of another than the commonest length take
    no part.  Returns query_id, rank, vec_id and score (the distance), nearest
    first, ties to the smaller vec_id; other columns are left out.
    """
    empty = "query_id long, rank int, vec_id long, score double"
    usable_vectors = usable(vectors, key, column)
    sizes = usable_vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], empty)
    own_size = F.size("vector") == sizes["size"]
    usable_vectors = usable_vectors.where(own_size)
    graph = fit_centroids(usable_vectors, sizes["count"])
    index = materialised(_listed(usable_vectors, graph), "posting_lists")
    usable_queries = usable(queries, key, column).where(own_size)
    ratio = measured_ratio(usable_vectors, usable_queries, index, graph, k)
    visits = materialised(_visited(usable_queries, graph, ratio), "list_visits")

    # At most LISTS rows: how many blocks each list and its queries are split into.
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    splits = F.broadcast(blocks(index, "index_blocks").join(blocks(visits, "visit_blocks"), "list"))
    each = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    stored = index.join(splits, "list").withColumn("a", _block("vec_id", "index_blocks")).withColumn("b", each("visit_blocks"))
    asked = visits.join(splits, "list").withColumn("b", _block("vec_id", "visit_blocks")).withColumn("a", each("index_blocks"))

    def compare(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(stored):
            stored = stored.sort_values("vec_id")
            ids, points = stored["vec_id"].to_numpy(), np.stack(stored["vector"].to_numpy())
            step = max(1, (1 << 21) // points.size)
            for start in range(0, len(asked), step):
                part = asked.iloc[start : start + step]
                own = part["vec_id"].to_numpy()
                gaps = np.sqrt(((points - np.stack(part["vector"].to_numpy())[:, None]) ** 2).sum(2))
                gaps[own[:, None] == ids] = np.inf
                best = np.argsort(gaps, 1, kind="stable")[:, :k]
                near = np.take_along_axis(gaps, best, 1)
                row, column = np.nonzero(np.isfinite(near))
                out.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[best[row, column]], "score": near[row, column]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys, kept = ["list", "a", "b"], ["list", "a", "b", "vec_id", "vector"]
    found = asked.select(kept).groupBy(keys).cogroup(stored.select(kept).groupBy(keys))
    found = found.applyInPandas(compare, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every embedding whose vec_id is divisible by 100."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
