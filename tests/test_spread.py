"""Hot keys, whole-table ranks and exact pruning: no task and no requester does more than needed."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tablewise.operators.features import label_index, with_label, with_value


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_labels_of_many_classes(spark):
    rows = spark.range(60000).select((F.col("id") % 20000).alias("kind")).unionByName(spark.range(5).select(F.lit(7).cast("long").alias("kind")))
    index = label_index(rows, "kind").cache()
    labelled = with_label(rows.unionByName(spark.range(-1, 0).toDF("kind")), index, "kind")
    assert labelled.where("label is null").collect() == [(-1, None)]
    assert labelled.where("kind = 7").first()["label"] == 0.0
    back = with_value(labelled.withColumnRenamed("label", "prediction"), index, "kind")
    assert back.where("kind >= 0 and (predicted is null or predicted != kind)").count() == 0
