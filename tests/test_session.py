"""Written tables leave no shuffle files behind."""

from __future__ import annotations

import time
from pathlib import Path

from tablewise.session import SHUFFLE_CLEANUP, write_table


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {path.name for folder in folders for path in Path(folder.getPath()).glob("*/shuffle_*.data")}


def test_shuffle_files_go_with_the_write(spark, scratch):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    table = write_table(spark.range(1000).selectExpr("id % 100 AS k").groupBy("k").count(), f"{scratch}/counts")
    # Executors delete the files a moment later.
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert table.count() == 100 and spark.conf.get(SHUFFLE_CLEANUP) == setting
