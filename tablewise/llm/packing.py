"""Packing of tokenized documents into training sequences of bounded length.

Documents are dealt into randomised groups.  Whole multiples of the sequence
length are cut off long documents.  What remains is packed first-fit
decreasing: a tournament tree over the bins' free room finds the first bin that
can take a piece.  The emptiest bins are then cut up to fill the gaps of others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import rows, table, tokenizer_file
from .pieces import encode_documents

#: Bytes of text in one group: over a thousand documents of usual length.
GROUP_BYTES = 4 << 20

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int, int, int]  # document, start, length


def first_fit_decreasing(sizes: list[int], room: int) -> list[list[int]]:
    """Bins of indexes into ``sizes``, each bin's sizes adding up to ``room`` at most.

    ``tree[1]`` is the largest free room of all bins; each node holds the
    larger of its two children, and the leaves are the bins from left to right.
    """
    leaves = 1 << max(1, len(sizes) - 1).bit_length()
    tree = [room] * (2 * leaves)
    bins: list[list[int]] = [[] for _ in range(leaves)]
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        node = 1
        while node < leaves:
            node = 2 * node + (tree[2 * node] < sizes[item])
        bins[node - leaves].append(item)
        tree[node] -= sizes[item]
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return [b for b in bins if b]


def pack(sizes: list[int], room: int) -> list[list[Piece]]:
    """Sequences of pieces that cover documents of the given sizes once, with little padding.

    The emptiest bins are cut up to fill the others to ``room``.  What is left,
    less than one sequence, is cut into sequences whose lengths are powers of
    two.
    """
    full = [[(d, start, room)] for d, size in enumerate(sizes) for start in range(0, size - room + 1, room)]
    rest = [(d, size - size % room, size % room) for d, size in enumerate(sizes) if size % room]
    bins = [[rest[i] for i in b] for b in first_fit_decreasing([p[2] for p in rest], room)]
    bins.sort(key=lambda b: -sum(p[2] for p in b))
    free = [room - sum(p[2] for p in b) for b in bins]
    at, left = 0, []
    while bins and free[-1]:
        free.pop()
        for doc, start, length in bins.pop():
            while length and at < len(bins):
                cut = min(length, free[at])
                if cut:
                    bins[at].append((doc, start, cut))
                free[at] -= cut
                start, length = start + cut, length - cut
                at += not free[at]
            if length:
                left.append((doc, start, length))
    size = sum(p[2] for p in left)
    powers = [1 << k for k in range(size.bit_length() - 1, -1, -1) if size >> k & 1]
    last: list[list[Piece]] = [[] for _ in powers]
    at = 0
    for doc, start, length in left:
        while length:
            cut = min(length, powers[at])
            last[at].append((doc, start, cut))
            start, length, powers[at] = start + cut, length - cut, powers[at] - cut
            at += not powers[at]
    return full + bins + last


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int = 2048) -> DataFrame:
    """Tokenize every ``text`` of ``docs`` and pack it into sequences of at most ``room`` tokens.

    Returns a row for each piece: its doc_id, its start among the document's
    ids, its length, the ids (little-endian unsigned 32-bit numbers), the
    document's number of ids, its sequence and its offset there.  A null text
    counts as empty and holds ``end_id`` alone.  Rows that share a doc_id are
    packed as documents of their own.  Other columns are left out.
    """

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_ids, texts in rows(batch, GROUP_BYTES, "doc_id", "text"):
                ids, begins = encode_documents(texts, tokenizer, end_id)
                data, sizes = ids.astype("<u4").tobytes(), np.diff(begins).tolist()
                out: list[tuple] = []
                for sequence in pack(sizes, room):
                    offset = 0
                    for d, start, length in sequence:
                        first = 4 * (int(begins[d]) + start)
                        piece = data[first : first + 4 * length]
                        out.append((doc_ids[d], start, length, piece, sizes[d], sequence_id, offset))
                        offset += length
                    sequence_id += 1
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in SCHEMA.split(", ")])

    order = F.xxhash64("doc_id")
    text = F.coalesce("text", F.lit("")).alias("text")
    dealt = docs.select(F.col("doc_id").cast("long"), text, order.alias("order")).repartition("order")
    return dealt.sortWithinPartitions("order", "doc_id").mapInArrow(sequences, SCHEMA)


def corpus_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of 2048 tokens and list each piece's place and checksum."""
    packed = pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
