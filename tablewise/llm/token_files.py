"""Token files: document ids in ascending order as byte-aligned variable-length numbers.

A file is a Parquet table whose rows are blocks of whole documents.  Each block
ranks its token ids by falling frequency, so the commonest 256 take one byte.
The block keeps its ranking, and two separate byte strings: ``control`` holds
the byte length of four numbers in each byte, ``data`` holds the numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import rows, table, tokenizer_file
from .pieces import encode_documents
from tablewise.session import run_dir

#: Bytes of text that one block is made of.
BLOCK_BYTES = 4 << 20

#: For each control byte, the byte lengths (1 to 4) of its four numbers.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1).astype(np.uint8)

BLOCK = pa.schema([
    ("shard", pa.int64()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("ranking", pa.binary()), ("control", pa.binary()), ("data", pa.binary()),
])
BLOCK_DDL = (
    "shard long, shard_start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "ranking binary, control binary, data binary"
)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    code = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    kept = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]]
    quads = np.concatenate([code, np.zeros(-len(code) % 4, np.uint8)]).reshape(-1, 4)
    return (quads << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8).tobytes(), kept.tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers behind :func:`pack_numbers`: lengths come from a table, then bytes are gathered."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    source = np.frombuffer(data, np.uint8)
    out = source[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        out[longer] |= source[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every ``text`` of ``docs`` and write token files at ``path`` in ascending ``doc_id`` order.

    A null text counts as empty and holds ``end_id`` alone.  A null doc_id
    comes first.  Rows that share a doc_id are all written.  Other columns are
    left out.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for doc_ids, texts in rows(batch, BLOCK_BYTES, "doc_id", "text"):
                ids, begins = encode_documents(texts, tokenizer, end_id)
                counts = np.bincount(ids)
                ranking = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
                rank = np.zeros(len(counts), np.uint32)
                rank[ranking] = np.arange(len(ranking))
                control, data = pack_numbers(rank[ids])
                block = [shard, start, len(ids), doc_ids, np.diff(begins).tolist(), ranking.tobytes(), control, data]
                yield pa.RecordBatch.from_pylist([dict(zip(BLOCK.names, block))], schema=BLOCK)
                start += len(ids)

    text = F.coalesce("text", F.lit("")).alias("text")
    ordered = docs.select(F.col("doc_id").cast("long"), text).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_DDL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                ranking = np.frombuffer(block["ranking"], "<u4")
                ids = ranking[unpack_numbers(block["control"], block["data"], block["n_tokens"])].tobytes()
                ends = np.cumsum(block["lengths"])
                begins = ends - block["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([block["shard"]] * len(ends), pa.int64()),
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "shard_start": pa.array(begins + block["shard_start"], pa.int64()),
                    "n_tokens": pa.array(block["lengths"], pa.int64()),
                    "ids": pa.array([ids[4 * i : 4 * j] for i, j in zip(begins.tolist(), ends.tolist())], pa.binary()),
                })

    files = spark.read.schema(BLOCK_DDL).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    offsets = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    found = files.mapInArrow(documents, "shard long, doc_id long, shard_start long, n_tokens long, ids binary")
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return found.join(F.broadcast(offsets), "shard").select("doc_id", start, "n_tokens", "ids")


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as byte-level BPE token files and list each document's place and checksum in them."""
    path = run_dir(spark, "token_files")
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
