"""Trie of conversations: which ones begin with the same turns, and what sharing those turns saves.

A conversation is a path: a record for each turn, made of a digest of its role
and text and its number of words.  Nodes are found by peeling.  From the greatest
depth downwards, conversations that end at a depth join the nodes that survive
from below; equal paths form a node; then the last turn is stripped and the rest
grouped again.  Counts of a node's subtree are complete at the moment it is
found.

Paths are sorted over the cluster, so nearly all members of a node lie in one
block.  The few nodes that reach over a block's edges pass what they have
gathered on to another round, as a path that ends there.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialised
from .quality import words_of

#: Bytes of a turn's record: its digest, then its number of words.
DIGEST, RECORD = 16, 24

#: Bytes of paths that are peeled together.
BLOCK_BYTES = 8 << 20

#: Stands for a null conv_id, so that it can be compared; it sorts first.
NO_ID = -(1 << 63)

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

#: Rows of found nodes, and of nodes to go on with (which have a path instead of a parent).
FOUND = "node binary, conv_id long, depth long, parent binary, parent_conv_id long, path binary, " + ", ".join(f"{c} long" for c in COUNTS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path and node (the key of the node where it ends) of every conversation.

    ``turns`` has conv_id, turn, role and text; turns go by number, null first,
    and repeated numbers by a digest of the turn.  A null role or text counts as
    empty, and a null conv_id as one conversation.  ``conversations`` lists
    conv_ids that must be there even without turns.  A conversation's records,
    24 bytes a turn, must fit into a row.  Other columns are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    record = F.concat(digest, F.lpad(F.hex(F.size(words_of(text))), 2 * (RECORD - DIGEST), "0"))
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"), F.struct("turn", record.alias("record")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id")), allowMissingColumns=True)
    # Rows without a turn keep their conversation and add nothing to its list.
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["record"].alias("records"))
    paths = listed.select("conv_id", F.unhex(F.array_join("records", "")).alias("path"))
    return paths.withColumn("node", F.unhex(F.md5("path")))


def common_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths begin with together."""
    low, high = 0, min(len(a), len(b)) // RECORD
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * RECORD] == b[: middle * RECORD]:
            low = middle
        else:
            high = middle - 1
    return low


def keys(path: bytes) -> list[bytes]:
    """Keys of the nodes on a path, from the root on."""
    digest = hashlib.md5()
    found = [digest.digest()]
    for i in range(0, len(path), RECORD):
        digest.update(path[i : i + RECORD])
        found.append(digest.copy().digest())
    return found


def peel(items: list[tuple], edges: Callable[[bytes, int], bool]) -> tuple[list[tuple], list[tuple]]:
    """Nodes of a block, and items for another round.

    An item is (path, conv_id, *COUNTS): conversations that end where the path
    does, with what was gathered there before.  ``edges(path, depth)`` tells if
    the node at ``depth`` of ``path`` may have members outside of the block.
    """
    ended: dict[int, list] = defaultdict(list)
    for path, *counts in items:
        ended[len(path) // RECORD].append((keys(path), path, *counts))
    nodes, rest, surviving = [], [], []
    for depth in range(max(ended, default=-1), -1, -1):
        groups: dict[bytes, tuple[list, list]] = {}
        for place, members in enumerate((surviving, ended.pop(depth, []))):
            for member in members:
                groups.setdefault(member[0][depth], ([], []))[place].append(member)
        surviving = []
        for key, (children, stopped) in groups.items():
            members = children + stopped
            on_path, path = members[0][:2]
            conv_id = min(member[2] for member in members)
            n_convs, n_leaves, saved = (sum(member[i] for member in members) for i in (3, 5, 6))
            n_children = len(children) + sum(member[4] for member in stopped)
            shared = edges(path, depth)
            for child in children:
                nodes.append((child[0][depth + 1], child[2], depth + 1, key, None if shared else conv_id, None, *child[3:]))
            if shared:
                rest.append((None, conv_id, depth, None, None, path[: depth * RECORD], n_convs, n_children, n_leaves, saved))
                continue
            words = int.from_bytes(path[depth * RECORD - RECORD + DIGEST : depth * RECORD]) if depth else 0
            surviving.append((on_path, path, conv_id, n_convs, n_children, n_leaves if n_children else 1, saved + (n_convs - 1) * words))
    nodes += [(root[0][0], root[2], 0, None, None, None, *root[3:]) for root in surviving]
    return nodes, rest


def _peeled(last: bool, block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Peels a partition of sorted items in blocks of about ``block_bytes``. In the ``last`` round, no node has members elsewhere."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], bytes | None]]:
        """Items of each block, and the path that follows it."""
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for item in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", *COUNTS))):
                if size > block_bytes and not last:
                    yield held, item[0]
                    held, size = [], 0
                held.append(item)
                size += len(item[0]) + RECORD
        if held:
            yield held, None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for items, after in blocks(batches):
            first, final = items[0][0], items[-1][0]
            # How far the nodes at both ends of the block go on in its neighbours. Those of other partitions are unknown.
            up = len(first) // RECORD if before is None else common_turns(before, first)
            down = len(final) // RECORD if after is None else common_turns(final, after)
            start, end, before = first[: up * RECORD], final[: down * RECORD], final

            def edges(path: bytes, depth: int) -> bool:
                own = path[: depth * RECORD]
                return not last and (not depth or start.startswith(own) or end.startswith(own))

            nodes, rest = peel(items, edges)
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), *[pa.int64()] * len(COUNTS)]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*nodes, *rest), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in FOUND.split(", ")])

    return run


def prefix_trie(paths: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every node of the trie over ``paths`` (see :func:`conversation_paths`).

    Returns node (its key), conv_id (its smallest member), depth,
    parent_conv_id (its parent's conv_id, null for the root), n_convs (members),
    n_children, n_leaves (nodes without children in its subtree, itself
    included) and saved_tokens: the words that need no second reading if each
    node of the subtree is read once.  Equal conversations share all nodes.
    Without conversations there are no nodes.
    """
    items = paths.select("path", "conv_id", F.lit(1).cast("long").alias("n_convs"), *(F.lit(0).cast("long").alias(c) for c in COUNTS[1:]))
    rounds: list[DataFrame] = []
    size, last = None, False
    while not last:
        before, size = size, items.agg(F.coalesce(F.sum(F.octet_length("path") + RECORD), F.lit(0))).first()[0]
        # Rounds end when one block holds all that is left, or when that no longer shrinks.
        last = size <= block_bytes or (before is not None and 2 * size > before)
        dealt = items.repartition(1) if last else items.repartitionByRange("path", "conv_id")
        found = materialised(dealt.sortWithinPartitions("path", "conv_id").mapInArrow(_peeled(last, block_bytes), FOUND), "prefix_trie")
        rounds.append(found.where("node is not null"))
        items = found.where("node is null").select("path", "conv_id", *COUNTS)
    nodes = rounds[0]
    if len(rounds) > 1:
        later = rounds[1]
        for found in rounds[2:]:
            later = later.unionByName(found)
        parents = later.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
        known = nodes.unionByName(later).join(parents, "parent", "left")
        nodes = known.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    ids = [F.nullif(F.col(c), F.lit(NO_ID)).alias(c) for c in ("conv_id", "parent_conv_id")]
    return nodes.select("node", ids[0], "depth", ids[1], *COUNTS)
