"""The trie of conversations against a plain one, with blocks of every size."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tablewise.llm import prefix_trie as trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """Nodes by (conv_id, depth): parent_conv_id, the counts, and the conversations that end there."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[child] for child in children[path]) or 1
        words = len(path[-1][1].split()) if path else 0
        saved[path] = sum(saved[child] for child in children[path]) + (len(members[path]) - 1) * words
    return {
        (own[0], len(path)): (
            members[path[:-1]][0] if path else None, len(own), len(children[path]), leaves[path], saved[path],
            [c for c in own if len(conversations[c]) == len(path)],
        )
        for path, own in members.items()
    }


def made_up() -> dict[int, list[tuple[str, str]]]:
    """Random conversations from few turns, with equal ones, long ones and ones without turns."""
    draw = random.Random(9)
    turns = [("user", "a"), ("user", "b c"), ("assistant", "a"), ("", ""), ("system", "one two  three\n")]
    found = {i: draw.choices(turns, weights=[9, 3, 2, 1, 1], k=draw.randrange(7)) for i in range(400)}
    found |= {400 + i: [("user", f"turn {k}") for k in range(300 + i % 3)] for i in range(6)}
    return found | {500 + i: [("user", "a"), ("assistant", "sure")] for i in range(100)}


@pytest.mark.parametrize("block_bytes", [1, 3000, 8 << 20])
def test_trie_equals_plain_one(spark, block_bytes):
    conversations = made_up()
    rows = [(c, t, role or None, text or None, 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int").repartition(7)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    paths = trie.conversation_paths(turns, everyone).cache()
    ends = defaultdict(list)
    for row in paths.collect():
        ends[bytes(row.node)].append(row.conv_id)
    found = {(r.conv_id, r.depth): (*tuple(r)[3:], sorted(ends[bytes(r.node)])) for r in trie.prefix_trie(paths, block_bytes).collect()}
    assert found == plain_trie(conversations)


def test_null_ids_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "user", "x y"), (None, None, "system", "s"), (5, 1, "system", "s")]
    nodes = trie.prefix_trie(trie.conversation_paths(spark.createDataFrame(rows, schema))).collect()
    assert sorted((r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.saved_tokens) for r in nodes) == [
        (0, None, None, 2, 1), (1, None, None, 2, 1), (2, None, None, 1, 0)
    ]
    assert trie.prefix_trie(trie.conversation_paths(spark.createDataFrame([], schema))).count() == 0
