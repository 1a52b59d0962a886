"""Quality measures against a brute-force version, and the cascade's order and verdicts."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablewise.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made up for the test: null, empty and blank texts, repeated passages that overlap, repeated lines, odd white space.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 9, "x " * 5000,
    "p q r s t u v w x p q r s t u v w y p q r s t u v w x", "same line\nsame line\n\n  \nsame line \nother\rline\nsame line",
    "tab\tand\x0bvertical\x0cfeed\r\nno\xa0break space", "# * $ % & | < > ## <b>é 日本語</b>", "ONE TWO THREE!!! " * 10,
]


def counts(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words by plain loops."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", -1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, rejected_by string, n_words int")


def test_measures_equal_brute_force(docs):
    for row in quality.measured(docs).collect():
        found = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words
        assert found == counts(TEXTS[row.doc_id]), TEXTS[row.doc_id]


def test_cascade_keeps_what_breaks_no_rule(spark, docs):
    rules = quality.corpus_rules()
    found = quality.cascade(docs, rules)
    assert set(found.columns) == {*docs.columns, "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"}
    one_by_one = quality.measured(docs).select("doc_id", *(F.coalesce(r.broken, F.lit(False)).alias(r.name) for r in rules))
    broken = {row.doc_id: {r.name for r in rules if row[r.name]} for row in one_by_one.collect()}
    for row in found.collect():
        assert row.rejected_by in broken[row.doc_id] if broken[row.doc_id] else row.rejected_by is None
    assert quality.cascade(spark.createDataFrame([], "doc_id long, text string"), rules).count() == 0


def test_rules_that_reject_more_for_their_cost_run_first(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 300).alias("text"))
    slow = F.length(F.regexp_replace("text", "(w|o|r|d)+ ", "")) == 0
    rules = [quality.Rule("nothing", F.lit(False)), quality.Rule("slow", slow), quality.Rule("quick", F.col("doc_id") >= 0)]
    assert [rule.name for rule in quality.by_rejections_per_cost(rows, rules)] == ["quick", "slow", "nothing"]


def test_later_rules_are_not_evaluated_for_rejected_rows(spark):
    rules = [quality.Rule("first", F.col("id") >= 0), quality.Rule("second", F.raise_error(F.lit("evaluated")).cast("boolean"))]
    assert {row[0] for row in spark.range(5).select(quality.first_broken(rules)).collect()} == {"first"}
