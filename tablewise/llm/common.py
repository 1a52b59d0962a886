"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import run_dir, settings, write_table

#: Texts are long rows: batches of the usual 10,000 would take much memory in the JVM and in Python at once.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "4000", "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialised(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the session's shared folder, and read back."""
    with settings(df.sparkSession, SMALL_BATCHES):
        return write_table(df, run_dir(df.sparkSession, job))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as its text and one struct of everything else, so that no column can clash with a new one."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("_own"))


def unpacked(df: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that :func:`packed` put away, in their order, some of them ``changed``."""
    return df.select(*(changed.get(c, F.col("text") if c == "text" else F.col("_own")[c]).alias(c) for c in columns))


def fold(key: Column | str, folds: int) -> Column:
    """Fold number of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def text_bytes(column: str = "text") -> Column:
    """UTF-8 bytes of a text column, null read as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes add up to about ``most``; one large item is a range of its own."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def rows(batch: pa.RecordBatch, most_bytes: int, *columns: str) -> Iterator[tuple[list, ...]]:
    """Columns of ``batch`` as lists, the last one being text or bytes, in ranges of bounded size."""
    sizes = pc.binary_length(batch.column(columns[-1])).to_numpy(zero_copy_only=False)
    for i, j in slices(sizes, most_bytes):
        yield tuple(batch.column(c).slice(i, j - i).to_pylist() for c in columns)
