"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  It is
written as Parquet and read again before the next stage begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.llm.common import materialised, table, tokenizer_file
from tablewise.llm.language import keep_identified
from tablewise.llm.ngram_join import keep_one_of_each
from tablewise.llm.packing import pack_documents
from tablewise.llm.pii import mask_personal_data
from tablewise.llm.toxicity import keep_clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens; ids are little-endian unsigned 32-bit numbers."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", keep_identified),
    ("toxicity", keep_clean),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialised(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
