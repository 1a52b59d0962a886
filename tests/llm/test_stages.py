"""The pipeline's stages keep clean documents, all their columns, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewise.llm import language, ngram_join, pii, toxicity

WORDS = {"en": "the river and of stone under with old house walks".split(), "de": "der fluss und von stein unter mit altes haus geht".split()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made up for the test: two languages, toxic ones among them, copies, and columns named as the stages' own."""
    draw, rows = random.Random(8), []
    for i in range(240):
        lang = "de" if i % 2 else "en"
        text = " ".join(draw.choices(WORDS[lang], k=40)) + "."
        rows.append((i, text + (" You vile scumbag." if i % 5 == 0 else ""), lang if i % 3 else None, "web", 0.5, "a@b.c", [i], "x"))
    rows += [(240, rows[1][1], "de", "web", 1.5, None, [1], "y"), (None, rows[1][1], "de", None, None, None, None, None), (241, None, "en", None, 0.0, "", [], "")]
    schema = "doc_id long, text string, lang string, source string, score double, email string, other array<int>, offending string"
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, schema).withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(240)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


STAGES = [language.keep_identified, toxicity.keep_clean, ngram_join.keep_one_of_each, pii.mask_personal_data]


@pytest.mark.parametrize("stage", STAGES, ids=lambda stage: stage.__name__)
def test_stages_keep_columns_as_they_are(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = stage(spark, docs, tables)
    assert found.dtypes == docs.dtypes
    changed = {"lang"} if stage is language.keep_identified else set()
    before = {row.doc_id: row.asDict() for row in docs.collect()}
    after = found.collect()
    for row in after:
        assert {k: v for k, v in row.asDict().items() if k not in changed} == {k: v for k, v in before[row.doc_id].items() if k not in changed}
    kept = {row.doc_id for row in after}
    clean = {i for i in range(240) if i % 5} - {1}
    assert clean <= kept
    if stage is toxicity.keep_clean:
        assert kept == clean | {1, 240, 241, None}


def test_pipeline_packs_what_the_stages_keep(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    ids = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    assert {i for i in range(240) if i % 5} - {1} <= ids and not {i for i in range(240) if i % 5 == 0} & ids
    assert 241 not in ids and len(ids & {1, 240, None}) == 1
