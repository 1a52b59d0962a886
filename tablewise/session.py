"""Where jobs keep their outputs and checkpoints.

Jobs write their tables under the session's ``spark.checkpoint.dir``, a
folder every executor and the driver can reach on a cluster.  Writing a result
and reading it back also cuts the lineage, so a lost executor costs a
re-read, not a re-computation of the whole job.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for job outputs.

    It is ``spark.checkpoint.dir``, or else the context's checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tablewise/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings of the session that hold within this block only."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffles_dropped(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block Spark deletes each query's shuffle files as soon as the query ends.

    Without it they stay on disk until the driver happens to collect garbage.
    """
    return settings(spark, {SHUFFLE_CLEANUP: "true"})


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Existing data at ``path`` is never replaced: every run writes into a new
    folder (see :func:`run_dir`).  The shuffle files behind ``df`` go as soon
    as the table is written.
    """
    with shuffles_dropped(df.sparkSession):
        df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


class PassingTable:
    """A table that a job writes for itself, in a new folder, and drops once it has what it needs from the ``rows``."""

    def __init__(self, df: DataFrame, job: str):
        self._spark, self._path = df.sparkSession, run_dir(df.sparkSession, job)
        self.rows = write_table(df, self._path)

    def drop(self) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)


def report(spark: SparkSession, path: str, **measures: float | None) -> DataFrame:
    """A small table at ``path`` with a row for each measure of a run: measure and value."""
    rows = [(name, None if value is None else float(value)) for name, value in measures.items()]
    return write_table(spark.createDataFrame(rows, "measure string, value double").coalesce(1), path)
