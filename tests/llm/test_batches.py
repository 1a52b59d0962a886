"""Tables of the corpus jobs are written in small batches."""

from __future__ import annotations

import pyarrow as pa

from tablewise.llm.common import SMALL_BATCHES, materialised


def test_written_texts_come_in_small_batches(spark):
    before = {key: spark.conf.get(key) for key in SMALL_BATCHES}

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)]})

    texts = spark.range(0, 9000, 1, 1).selectExpr("string(id) AS text")
    found = [r.n for r in materialised(texts.mapInArrow(sizes, "n long"), "batch_sizes").collect()]
    assert sum(found) == 9000 and max(found) <= 4000
    assert {key: spark.conf.get(key) for key in SMALL_BATCHES} == before
