"""Repair of conversations whose turns are missing, repeated, blank or cut off.

A sound conversation is an optional system turn, then user and assistant in
turn.  The repair grammar has a symbol ``X[p, q]`` for every pair of states,
which stands for turns that lead from p to q, and rules ``X[p, q] -> X[p, r]
X[r, q]``.  A cell holds the cheapest edits of a span of turns for one symbol,
as (cost, audit).  Turns may be inserted anywhere, so every cell is closed under
insertion.  Spans are combined bottom-up, from single turns to whole
conversations, and on Spark from the part of a conversation that one partition
holds to all of it.

Audit letters: Keep (0), Rerole to user or assistant (2), Delete (3, for blank
and repeated turns always), Insert an empty turn (2).  A cut-off turn that stays
costs 1 more.  Of equally cheap edits, the audit that sorts first wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import materialised

#: States of a conversation: nothing yet, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)

#: The states that a turn of each role leads between.
STEPS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}

#: A turn's mark is its role's initial: lower case if it is fine, upper case if cut off, a digit if it must go.
#: ``o`` stands for all other roles.
FINE, CUT, DOOMED = "suao", "SUAO", "0123"
INITIALS = str.maketrans(CUT + DOOMED, FINE + FINE)

#: Neighbouring roles that are in order.
LEGAL = ("su", "ua", "au")

#: Turns whose marks are parsed together.
BLOCK_TURNS = 1 << 16

#: Cheapest edits for each symbol, at ``4 * p + q``; None where there are none.
Cells = list[tuple[int, str] | None]

#: For each symbol, where to find the two parts of its rules.
RULES = [[(4 * p + r, 4 * r + q) for r in range(4)] for p in range(4) for q in range(4)]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together.

    Where a span is cut doesn't matter, so one cut is enough.  Among equally
    cheap edits of the same turns no audit is the beginning of another, so the
    first audits of both parts make the first audit of the whole.
    """
    found: Cells = []
    for rules in RULES:
        parts = [(a[0] + b[0], a[1] + b[1]) for i, j in rules if (a := left[i]) and (b := right[j])]
        found.append(min(parts) if parts else None)
    return found


def _single(edits: list[tuple[int, int, int, str]]) -> Cells:
    cells: Cells = [None] * 16
    for p, q, cost, letter in edits:
        cells[4 * p + q] = min(cells[4 * p + q] or (99, ""), (cost, letter))
    return cells


def _insertions() -> Cells:
    """Cells of no turns at all: what insertion alone can do."""
    once = _single([(p, p, 0, "") for p in range(4)] + [(p, q, 2, "I") for role in "ua" for p, q in STEPS[role]])
    return combine(once, once)


INSERTED = _insertions()


@lru_cache(1 << 16)
def short_span(marks: str) -> Cells:
    """Cells of a few turns."""
    if len(marks) > 1:
        return combine(short_span(marks[: len(marks) // 2]), short_span(marks[len(marks) // 2 :]))
    edits = [(p, p, 3, "D") for p in range(4)]
    if marks not in DOOMED:
        cut = int(marks in CUT)
        edits += [(p, q, 2 + cut, "R") for role in "ua" for p, q in STEPS[role]]
        edits += [(p, q, cut, "K") for p, q in STEPS.get(marks.lower(), [])]
    return combine(combine(INSERTED, _single(edits)), INSERTED)


def all_spans(spans: list[Cells]) -> Cells:
    """Cells of neighbouring spans together, combined in pairs, then in pairs of pairs, and so on."""
    while len(spans) > 1:
        last = spans[len(spans) & ~1 :]
        spans = [combine(a, b) for a, b in zip(spans[::2], spans[1::2])] + last
    return spans[0] if spans else INSERTED


def parse(marks: str) -> Cells:
    """Cells of a span of turns, given their marks."""
    return all_spans([short_span(marks[i : i + 8]) for i in range(0, len(marks), 8)])


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and audit of a whole conversation: it ends with an assistant turn, or is empty."""
    return min(cell for cell in (cells[4 * START + START], cells[4 * START + ASSISTANT]) if cell)


def illegal_pairs(roles: str) -> int:
    """Number of neighbouring initials that are out of order."""
    return max(0, len(roles) - 1) - sum(map(roles.count, LEGAL))


SPAN = "part int, block int, first string, last string, illegal long, costs array<long>, audits array<string>"


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of each conversation's turns in this partition, in blocks; input: conv_id and marks, in order."""
    part = TaskContext.get().partitionId()
    rows = (row for batch in batches for row in zip(batch.column("conv_id").to_pylist(), batch.column("marks").to_pylist()))
    found: list[tuple] = []

    def flushed() -> pa.RecordBatch:
        names = ["conv_id", *(column.split()[0] for column in SPAN.split(", "))]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string())]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], names=names)

    def blocks(runs: Iterator[str]) -> Iterator[str]:
        """Marks put together until a block is full."""
        held, size = [], 0
        for run in runs:
            held.append(run)
            size += len(run)
            if size >= BLOCK_TURNS:
                yield "".join(held)
                held, size = [], 0
        if held:
            yield "".join(held)

    size = 0
    for conv_id, runs in groupby(rows, lambda row: row[0]):
        for block, marks in enumerate(blocks(marks for _, marks in runs)):
            cells, roles = parse(marks), marks.translate(INITIALS)
            costs, audits = zip(*(cell or (None, None) for cell in cells))
            found.append((conv_id, part, block, roles[0], roles[-1], illegal_pairs(roles), list(costs), list(audits)))
            size += len(marks)
            if size >= BLOCK_TURNS:
                yield flushed()
                found, size = [], 0
    if found:
        yield flushed()


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, audit and illegal pairs of conversations; input: conv_id and their spans in order."""
    for batch in batches:
        out = []
        for conv_id, spans in zip(batch.column("conv_id").to_pylist(), batch.column("spans").to_pylist()):
            cells = [[None if a is None else (c, a) for c, a in zip(span["costs"], span["audits"])] for span in spans]
            edges = sum(illegal_pairs(a["last"] + b["first"]) for a, b in zip(spans, spans[1:]))
            out.append((conv_id, *cheapest(all_spans(cells)), edges + sum(span["illegal"] for span in spans)))
        if out:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "cost", "audit", "illegal"])


def _ordered(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Turns with a digest of their text instead of nulls, and the columns that put them in order."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    kept = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    return kept.withColumn("digest", F.unhex(F.md5("text"))), ["turn", "role", "digest"]


def inspect_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    A row for each conv_id, null being one of its own: gaps (missing turn
    numbers), the turns that are blank, duplicate or truncated (each turn counts
    for the first of these that fits), illegal (neighbouring roles out of
    order), cost and audit.  Turns go by number, null first, then by role and
    text.  A null role or text reads as a space.  Equal rows are turns of their
    own, so all but the first are duplicates.  Other columns are ignored.
    """
    kept, order = _ordered(turns)
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), F.lit(1))
    faults = kept.select("conv_id", *order, (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut"), F.lit(1).alias("copies"))
    same = ["conv_id", *order, "blank", "cut"]
    counted = faults.groupBy(same).agg(F.sum("copies").alias("copies"))
    # The first turn with a role and text, marked by a row of no copies: no text repeated for ever meets in one task.
    firsts = counted.groupBy("conv_id", "role", "digest", "blank", "cut").agg(F.min(F.struct("turn")).alias("at"))
    marked = counted.withColumn("new", F.lit(0)).unionByName(
        firsts.select("conv_id", "at.turn", "role", "digest", "blank", "cut", F.lit(0).cast("long").alias("copies"), F.lit(1).alias("new"))
    )
    marked = marked.groupBy(same).agg(F.sum("copies").alias("copies"), F.max("new").alias("new"))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    doomed = F.translate(initial, FINE, DOOMED)
    own = F.when(F.col("blank") | (F.col("new") == 0), doomed).when(F.col("cut"), F.upper(initial)).otherwise(initial)
    marked = materialised(marked.withColumn("marks", F.concat(own, F.repeat(doomed, (F.col("copies") - 1).cast("int")))), "conversation_marks")

    sorted_marks = marked.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    spans = sorted_marks.select("conv_id", "marks").mapInArrow(_parsed, f"conv_id long, {SPAN}")
    names = [column.split()[0] for column in SPAN.split(", ")]
    whole = spans.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*names))).alias("spans"))
    repaired = whole.mapInArrow(_whole, "conv_id long, cost long, audit string, illegal long")

    fresh = (F.col("new") == 1) & ~F.col("blank")
    sums = {
        "blank": F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)),
        "duplicate": F.sum(F.when(~F.col("blank"), F.col("copies") - F.col("new")).otherwise(0)),
        "truncated": F.sum((fresh & F.col("cut")).cast("long")),
    }
    by_turn = marked.groupBy("conv_id", "turn").agg(*(total.alias(name) for name, total in sums.items()))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    faults = by_turn.groupBy(F.col("conv_id").alias("own")).agg(gaps.alias("gaps"), *(F.sum(name).alias(name) for name in sums))
    found = repaired.join(faults, F.col("conv_id").eqNullSafe(F.col("own")))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after the edits; input: for each conversation a row with its audit, then its turns in order."""
    edits, before, place, conversation = iter(""), "", 0, None
    for batch in batches:
        out: list[tuple] = []

        def added(edit: str, role: str, text: str) -> None:
            nonlocal before, place
            place, before = place + 1, role[0]
            out.append((conversation, place, edit, role, text))

        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                conversation, before, place = conv_id, "", 0
                inner = audit.rstrip("I")
                edits = iter(inner)
                trailing = len(audit) - len(inner)
                left = len(inner) - inner.count("I")
            else:
                for edit in edits:
                    if edit != "I":
                        break
                    added("I", "assistant" if before == "u" else "user", "")
                if edit != "D":
                    added(edit, role if edit == "K" else "assistant" if before == "u" else "user", text)
                left -= 1
            if not left:
                for _ in range(trailing):
                    added("I", "assistant" if before == "u" else "user", "")
        if out:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "edit", "role", "text"])


def repair_conversations(turns: DataFrame, inspected: DataFrame) -> DataFrame:
    """Repaired turns: conv_id, place (from 1), edit (K, R or I), role and text.

    ``inspected`` is what :func:`inspect_conversations` found in the same
    ``turns``.  Each conversation's turns follow one another in order, within one
    partition; they pass through it one by one, however many there are.
    Conversations of which nothing is left have no rows.
    """
    kept, order = _ordered(turns)
    rows = kept.withColumn("audit", F.lit(None).cast("string")).unionByName(inspected.select("conv_id", "audit"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(_edited, "conv_id long, place long, edit string, role string, text string")
