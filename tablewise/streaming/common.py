"""Running a file stream to completion with idempotent per-batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewise.sources.tables import path_exists


def batch_path(out_dir: str, table: str, batch_id: int) -> str:
    """Folder of one micro-batch's share of ``table``."""
    return f"{out_dir}/{table}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, out_dir: str, table: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write (or, on replay, rewrite) one micro-batch's rows of ``table``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(batch_path(out_dir, table, batch_id))


def read_batches(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """All micro-batch shares of ``table`` (empty when no batch wrote any)."""
    root = f"{out_dir}/{table}"
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id long").parquet(root)


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str | None = None) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop.

    Re-running with the same checkpoint resumes after the last committed
    batch: files already read are not read again.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
