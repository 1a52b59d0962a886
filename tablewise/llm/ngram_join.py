"""Exact near-duplicate join on word shingles, with parity sketches as the index.

A parity sketch deals a set's elements into segments and keeps the XOR of each
segment's hashes.  Every element that two sets don't share changes one segment
at most, so sets that are similar enough agree in some segment.  Segments are
made for each band of set sizes, and sets that meet in one are compared.

Equal sets are one node from the start.  The smallest node of a segment is its
hub, and segments with the same hub are one group, so near copies that share
hundreds of segments meet a few times only.  In a group, each node is first
linked to the hub or else to the node nearest to it; whatever that leaves apart
is then compared in full, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import materialised, rows, table, text_bytes

#: Words of a shingle.
WORDS = 5

#: Nodes of a group that are compared all with all at once. In larger groups, links found first spare most pairs.
CROWD = 8

CHUNK_BYTES = 4 << 20

#: Keys are shuffled in so many turns, as they take more room than the texts. Each turn reads the texts again.
KEY_TURNS = 2

#: Rows are looked up by hash buckets first. The list of wanted buckets goes to every task, so this bounds its length.
LOOKUP_BUCKETS = 1 << 22

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of five words; a shorter text is one shingle."""
    from xxhash import xxh3_64_intdigest

    words = text.lower().split()
    if len(words) < WORDS:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = sum((hashes[i : len(hashes) - WORDS + 1 + i] ^ (hashes[i : len(hashes) - WORDS + 1 + i] >> np.uint64(29))) * _MIX[i] for i in range(WORDS))
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def node_of(own: np.ndarray) -> int:
    """Number that stands for all texts with this set of shingles."""
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(own.tobytes()) >> 1


def bit_sketch(own: np.ndarray, finer: int = 0) -> bytes:
    """Parity of the elements that fall on each bit, with one or two bits for each element (a power of two, 64 at least), doubled ``finer`` times."""
    bits = 1 << max(6, len(own).bit_length() + finer)
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def bands() -> Iterator[tuple[int, int, int]]:
    """Bands of set sizes: first size, first size of the next band, and most elements not shared by linked sets.

    With a similarity of 3/4 or more, sets of a and b elements differ in
    (a + b) / 7 elements at most.
    """
    first = 1
    while True:
        after = max(first + 1, first * 4 // 3)
        yield first, after, 2 * (after - 1) // 7
        first = after


def segment_keys(own: np.ndarray) -> np.ndarray:
    """Keys of which two linked, unequal sets share at least one.

    A set has keys in its own band and, if it can be the smaller of a pair
    there, in those above.  Empty segments give no key unless the set has so
    few others that a partner might agree in empty ones alone; a partner differs in
    a third of the set's own size at most.  Keys have 48 bits, which keeps their
    shuffle small; sets that meet by chance are told apart later.
    """
    found = []
    for band, (first, after, apart) in enumerate(bands()):
        if first * 3 > len(own) * 4:
            break
        if len(own) >= after or not apart:
            continue
        segments = np.uint64(apart + apart // 8 + 4)
        place = (own >> np.uint64(33)) % segments
        order = np.argsort(place, kind="stable")
        place, hashes = place[order], own[order] * _MIX[0]
        starts = np.flatnonzero(np.diff(place.astype(np.int64), prepend=-1))
        parity = np.bitwise_xor.reduceat(hashes, starts)
        used = place[starts]
        if len(starts) <= min(apart, len(own) // 3):
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), used)
            parity, used = np.concatenate([parity, np.zeros(len(empty), np.uint64)]), np.concatenate([used, empty])
        mixed = (parity ^ (used * _MIX[1]) ^ (_MIX[2:3] * np.uint64(band + 1))) * _MIX[3]
        found.append((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(16))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _meetings(docs: DataFrame) -> DataFrame:
    """hub and node, once each: two nodes with a common key are together under at least one hub, which is a node itself."""

    def keyed(turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (texts,) in rows(batch, CHUNK_BYTES, "text"):
                    sets = {node_of(own): own for own in map(shingles, texts)}
                    keys = [own[own % np.uint64(KEY_TURNS) == turn] for own in map(segment_keys, sets.values())]
                    nodes = np.repeat(np.fromiter(sets, np.int64, len(sets)), list(map(len, keys)))
                    yield pa.RecordBatch.from_pydict({"key": np.concatenate(keys).view(np.int64), "node": nodes})

        return run

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        keys, nodes = (c.to_numpy() for c in pa.Table.from_batches(held).combine_chunks().columns)
        order = np.lexsort([nodes, keys])
        keys, nodes = keys[order], nodes[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        hubs = np.repeat(nodes[starts], sizes)
        # A key whose last node is its first has one node only.
        shared = np.repeat(nodes[starts + sizes - 1] != nodes[starts], sizes)
        found = np.unique(np.stack([hubs[shared], nodes[shared]], 1), axis=0)
        yield pa.RecordBatch.from_pydict({"hub": found[:, 0], "node": found[:, 1]})

    texts = docs.select(text_bytes().alias("text"))
    found = []
    for turn in range(KEY_TURNS):
        keys = texts.mapInArrow(keyed(turn), "key long, node long").repartition("key")
        found.append(materialised(keys.mapInArrow(met, "hub long, node long").distinct(), "shingle_meetings"))
    return materialised(reduce(DataFrame.union, found).distinct(), "shingle_meetings")


def near_in_group(sizes: np.ndarray, sketches: list[np.ndarray], roots: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each set of a group, later ones that may be linked to it and have another root, and how far apart they are.

    Two sets differ in at least as many elements as their sketches in bits.  A
    longer sketch is first folded to the length of the shorter; ``sketches``
    come in order of length.
    """
    start, folded = 0, np.zeros((0, 0), np.uint64)
    for i in range(len(sketches) - 1):
        width = len(sketches[i])
        if width != folded.shape[1]:
            start, folded = i, np.stack([np.bitwise_xor.reduce(x.reshape(-1, width)) for x in sketches[i:]])
        apart = np.bitwise_count(folded[i + 1 - start :] ^ folded[i - start]).sum(1, dtype=np.int64)
        both = sizes[i + 1 :] + sizes[i]
        fits = 4 * np.minimum(sizes[i + 1 :], sizes[i]) >= 3 * np.maximum(sizes[i + 1 :], sizes[i])
        near = np.flatnonzero((7 * apart <= both) & fits & (roots[i + 1 :] != roots[i]))
        if len(near):
            yield i, near + i + 1, apart[near] / both[near]


def nearest_pairs(near: Iterator[tuple[int, np.ndarray, np.ndarray]], hub: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """One pair for each of ``n`` sets that has any: with the hub if that is near, else with the nearest set."""
    least, partner = np.full(n, np.inf), np.full(n, -1)
    for i, others, apart in near:
        apart = np.where((others == hub) | (i == hub), -1.0, apart)
        closer = apart < least[others]
        least[others[closer]], partner[others[closer]] = apart[closer], i
        best = np.argmin(apart)
        if apart[best] < least[i]:
            least[i], partner[i] = apart[best], others[best]
    own = np.flatnonzero(partner >= 0)
    return own, partner[own]


def rows_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose place is in ``places``; most of the others drop out before any text is shuffled."""
    bucket = F.pmod("place", F.lit(LOOKUP_BUCKETS)).alias("_bucket")
    near = docs.select("*", bucket).join(F.broadcast(places.select(bucket).distinct()), "_bucket", "left_semi").drop("_bucket")
    return near.join(places, "place", "left_semi")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose sets have a similarity of 3/4 or more.

    Texts are shuffled and not their sets, which take several times the room.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (texts,) in rows(batch, CHUNK_BYTES, "text"):
                nodes = [node_of(shingles(text)) for text in texts]
                yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "text": pa.array(texts, pa.binary())})

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for first, second in zip(batch.column("first"), batch.column("second")):
                x, y = shingles(first.as_py()), shingles(second.as_py())
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                shared = np.count_nonzero(x[at] == y)
                keep.append(100 * shared >= 75 * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    place = lambda name: sets.select(F.col("node").alias(name), F.col("place").alias(f"at_{name}"))
    pairs = materialised(pairs.join(place("a"), "a").join(place("b"), "b"), "shingle_pairs")
    wanted = pairs.select(F.explode(F.array("at_a", "at_b")).alias("place")).distinct()
    found = rows_at(docs, wanted).select(text_bytes().alias("text"))
    # Repeated rows share a place; one of each is enough.
    found = found.mapInArrow(read, "node long, text binary").groupBy("node").agg(F.first("text").alias("text"))
    found = materialised(found, "shingle_texts")
    both = pairs.select("a", "b").join(found.select(F.col("node").alias("a"), F.col("text").alias("first")), "a")
    both = both.join(found.select(F.col("node").alias("b"), F.col("text").alias("second")), "b")
    return materialised(both.select("a", "b", "first", "second").mapInArrow(alike, "a long, b long"), "shingle_links")


def components(links: DataFrame) -> DataFrame:
    """node and root of all nodes in ``links`` (a, b): the root is the smallest node reachable.

    In turn, each node's larger neighbours and its smaller ones are linked to
    the smallest node around it, until nothing changes.
    """
    edges = materialised(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "components")
    for _ in count():
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).where("u != v").distinct()
        larger = materialised(larger, "components")
        least = larger.groupBy("u").agg(F.min("v").alias("root"))
        smaller = larger.join(least, "u").select(F.explode(F.array(F.struct("u", "root"), F.struct(F.col("v").alias("u"), "root"))).alias("x"))
        new = materialised(smaller.select("x.u", F.col("x.root").alias("v")).where("u != v").distinct(), "components")
        changed = new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty()
        edges = new
        if changed:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _near_pairs(meetings: DataFrame, sets: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b), a < b, of nodes that meet and whose sketches are near.

    Without ``roots`` these are all pairs of small groups and one for each node
    of a large one; with them, all pairs of large groups that the links found so
    far leave in different components.  The second time, finer sketches leave few false pairs.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        whole = pa.Table.from_batches(held)
        whole = whole.append_column("length", pc.binary_length(whole.column("sketch")))
        whole = whole.sort_by([("hub", "ascending"), ("length", "ascending"), ("node", "ascending")]).combine_chunks()
        hubs, nodes, roots_, sizes = (whole.column(name).to_numpy() for name in ("hub", "node", "root", "n_shingles"))
        starts = np.flatnonzero(np.append(True, hubs[1:] != hubs[:-1])).tolist()
        for i, j in zip(starts, [*starts[1:], len(hubs)]):
            own = nodes[i:j]
            sketches = [np.frombuffer(x, np.uint64) for x in whole.column("sketch").slice(i, j - i).to_pylist()]
            near = near_in_group(sizes[i:j], sketches, roots_[i:j])
            if first_links and j - i > CROWD:
                near = [nearest_pairs(near, int(np.flatnonzero(own == hubs[i])[0]), j - i)]
            else:
                near = ((np.full(len(others), x), others) for x, others, _ in near)
            for x, y in near:
                if len(x):
                    yield pa.RecordBatch.from_pydict({"a": np.minimum(own[x], own[y]), "b": np.maximum(own[x], own[y])})

    first_links = roots is None
    if first_links:
        members = meetings.withColumn("root", F.col("node"))
    else:
        members = meetings.join(roots, "node", "left").select("hub", "node", F.coalesce("root", "node").alias("root"))
        divided = members.groupBy("hub").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n"))
        members = members.join(divided.where(f"least < most and n > {CROWD}"), "hub", "left_semi")
    sketches = sets.select("node", "n_shingles", F.col("rough" if first_links else "fine").alias("sketch"))
    members = members.join(sketches, "node").select("hub", "node", "root", "n_shingles", "sketch")
    return members.repartition("hub").mapInArrow(compared, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Two texts are linked if their sets of five-word shingles have a similarity
    of 0.75 or more; component_id is the smallest doc_id reachable over links.
    Null texts and those without words have no shingles and stay alone.  Rows
    whose doc_id is null or repeated are all kept and link others as any row does.  Other columns are left out.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, places, texts in rows(batch, CHUNK_BYTES, "doc_id", "place", "text"):
                sets = list(map(shingles, texts))
                nodes = [node_of(own) if len(own) else None for own in sets]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "n_shingles": pa.array(map(len, sets), pa.int64()), "node": pa.array(nodes, pa.int64()),
                    "rough": pa.array(map(bit_sketch, sets), pa.binary()), "fine": pa.array((bit_sketch(own, 1) for own in sets), pa.binary()),
                    "place": pa.array(places, pa.int64()),
                })

    # A text is found again by what its row holds, as a doc_id can be null or repeated.
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("place"))
    described_as = "doc_id long, n_shingles long, node long, rough binary, fine binary, place long"
    all_sets = docs.select("doc_id", "place", text_bytes().alias("text")).mapInArrow(described, described_as)
    all_sets = materialised(all_sets, "shingle_counts")
    first = [F.min(c).alias(c) for c in ("doc_id", "place")] + [F.first(c).alias(c) for c in ("n_shingles", "rough", "fine")]
    sets = materialised(all_sets.where("node is not null").groupBy("node").agg(*first), "shingle_nodes")
    meetings = _meetings(docs)
    pairs = materialised(_near_pairs(meetings, sets), "shingle_neighbours")
    links = _verified(pairs, sets, docs)
    roots = components(links)
    crossing = materialised(_near_pairs(meetings, sets, roots).join(pairs, ["a", "b"], "left_anti"), "shingle_crossings")
    if not crossing.isEmpty():
        roots = components(links.union(_verified(crossing, sets, docs)))
    rooted = sets.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("node", "component_id")
    return all_sets.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Filter stage: keep one row of each group of near duplicates, that with the smallest doc_id.

    Rows are told apart by numbers of their own, as a doc_id can be null or repeated.
    """
    # Row numbers are settled by writing them down.
    numbered = materialised(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first._row")
    return numbered.join(kept, "_row", "left_semi").select(docs.columns)
