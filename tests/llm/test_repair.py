"""Repair of conversations against a search over all edits, turn by turn."""

from __future__ import annotations

import random
import re

import pytest

from tablewise.llm import repair

BLANK = re.compile(r"[\x20\x09-\x0D]*")
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """First fault of each turn, by plain loops."""
    found, seen = [], set()
    for role, text in turns:
        cut = text.rstrip(" \t\n\x0b\x0c\r")[-1:] not in (".", "!", "?")
        found.append("blank" if BLANK.fullmatch(text) else "duplicate" if (role, text) in seen else "truncated" if cut else "")
        seen.add((role, text))
    return found


def searched(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cheapest cost, first audit and repaired turns, by keeping the best way to reach every state after every turn."""
    def insert(best):
        for _ in range(2):
            for last, (cost, audit, kept) in list(best.items()):
                for role in NEXT[last].replace("s", ""):
                    way = cost + 2, audit + "I", kept + [("user" if role == "u" else "assistant", "")]
                    best[role] = min(best.get(role, way), way)
        return best

    best = insert({"": (0, "", [])})
    for (role, text), fault in zip(turns, faults(turns)):
        ways = {}
        for last, (cost, audit, kept) in best.items():
            options = [(last, 3, "D", [])]
            if fault not in ("blank", "duplicate"):
                cut = int(fault == "truncated")
                options += [(n, 2 + cut, "R", [("user" if n == "u" else "assistant", text)]) for n in NEXT[last] if n != "s"]
                options += [(n, cut, "K", [(role, text)]) for n in NEXT[last] if role[:1] == n]
            for state, price, letter, new in options:
                way = cost + price, audit + letter, kept + new
                ways[state] = min(ways.get(state, way), way)
        best = insert(ways)
    return min(best[last] for last in ("", "a") if last in best)


def made_up(seed: int) -> list[tuple[str, str]]:
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " "]
    return [(draw.choice(roles), draw.choice(["Yes.", "No!", "Well", " \t", "", "Why?", f"Turn {i}."])) for i in range(draw.randrange(12))]


#: Made up for the test: random turns, a sound conversation, one turn only, and a very long conversation.
CONVERSATIONS = [made_up(seed) for seed in range(150)] + [
    [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hello!")], [("system", "Alone.")], [("user", "Same.")] * 5,
    [(("user", "assistant", "assistant")[i % 3], f"Turn {i}{'.' * (i % 7)}") for i in range(3000)],
]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, t, role, text, "clash", i) for c, own in enumerate(CONVERSATIONS) for t, (role, text) in enumerate(own) for i in [0]]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string, place int").repartition(5)


def test_repair_equals_search(turns):
    inspected = repair.inspect_conversations(turns).cache()
    repaired: dict[int, list] = {}
    for row in repair.repair_conversations(turns, inspected).collect():
        assert row.place == len(repaired.setdefault(row.conv_id, [])) + 1
        repaired[row.conv_id].append((row.role, row.text))
    found = {row.conv_id: row for row in inspected.collect()}
    assert set(found) == {i for i, own in enumerate(CONVERSATIONS) if own}
    for conv_id, row in found.items():
        own = CONVERSATIONS[conv_id]
        cost, audit, kept = searched(own)
        assert (row.cost, row.audit, repaired.get(conv_id, [])) == (cost, audit, kept)
        kinds = faults(own)
        assert [row.blank, row.duplicate, row.truncated] == [kinds.count(kind) for kind in ("blank", "duplicate", "truncated")]
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(own, own[1:])]
        assert (row.illegal, row.gaps) == (sum(pair not in ("su", "ua", "au") for pair in pairs), 0)


def test_blocks_and_partitions_change_nothing():
    marks = "".join(random.Random(3).choices("sua" * 6 + "SUAO0123", k=999))
    whole = repair.parse(marks)
    assert repair.all_spans([repair.parse(marks[i : i + 37]) for i in range(0, 999, 37)]) == whole
    one_by_one = repair.INSERTED
    for mark in marks:
        one_by_one = repair.combine(one_by_one, repair.short_span(mark))
    assert one_by_one == whole


def test_nulls_gaps_and_empty_tables(spark):
    rows = [(None, 3, "user", "Hi."), (None, 6, "assistant", "Hi."), (7, None, None, None), (7, None, "user", "A."), (7, None, "user", "A.")]
    schema = "conv_id long, turn long, role string, text string"
    found = {row.conv_id: row for row in repair.inspect_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert tuple(found[None])[1:] == (2, 0, 0, 0, 0, 0, "KK")
    assert tuple(found[7])[1:] == (0, 1, 1, 0, 2, 8, "DKDI")
    empty = spark.createDataFrame([], schema)
    inspected = repair.inspect_conversations(empty)
    assert (inspected.count(), repair.repair_conversations(empty, inspected).count()) == (0, 0)
