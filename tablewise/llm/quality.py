"""Quality rules for texts, run as a cascade that stops at the first rule a text breaks.

On a sample, each rule's cost (seconds to evaluate it alone) and selectivity
(share of texts it rejects) are measured.  Rules then run in falling order of
rejections per second, so most bad texts meet few rules.  The order changes the
work and the rule that is named, never which texts are kept.  All of it is
DataFrame work.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import materialised, table

#: White space that separates words.
SPACE = " \t\n\x0b\x0c\r"

SYMBOLS = "#*$%&|<>"

#: Words in a window that counts as a repeated passage when it occurs again.
WINDOW = 8

#: About so many texts are drawn to measure the rules.
SAMPLED_TEXTS = 2000


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text: ``broken`` is true for texts to reject; null counts as false."""

    name: str
    broken: Column


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def without(text: Column, signs: str) -> Column:
    """``text`` without any of ``signs``."""
    return F.translate(text, signs, "")


def words_of(text: Column) -> Column:
    """The words of ``text``, in order."""
    return F.array_remove(F.split(F.translate(text, SPACE, " " * len(SPACE)), " "), "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window found twice or more in the text, the first one included."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))))

        def starts(placed: Column) -> Column:
            def again(own: Column, i: Column) -> Column:
                return F.coalesce(own["window"] == F.get(placed, i + 1)["window"], F.lit(False)) | F.coalesce(
                    own["window"] == F.get(placed, i - 1)["window"], F.lit(False)
                )

            return F.sort_array(F.transform(F.filter(placed, again), lambda own: own["start"]))

        def reach(starts: Column) -> Column:
            # A window covers its words up to where the next repeated one starts.
            gaps = F.transform(starts, lambda start, i: F.coalesce(F.least(F.get(starts, i + 1) - start, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bound(bound(placed, starts), reach))

    # Windows at the end of the text are shorter, each by one more word, so they equal no other.
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    windows = lambda hashes: F.transform(hashes, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, WINDOW)))
    return bound(bound(hashes, windows), covered)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    return bound(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def measures(text: Column) -> dict[str, Column]:
    """Counts of a text: words, characters in words, symbols, repeated lines, and words in repeated passages."""
    counted = bound(words_of(text), lambda words: F.struct(F.size(words).alias("n"), repeated_words(words).alias("repeated")))
    return {
        "counted": counted,
        "word_chars": F.length(without(text, SPACE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"),
        "n_dup_lines": repeated_lines(text).cast("long"),
    }


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; columns of these names are replaced.

    A null text counts as empty, and all its counts are 0.
    """
    found = docs.withColumns(measures(F.coalesce("text", F.lit(""))))
    counts = {"n_words": F.col("counted.n").cast("long"), "n_repeat_words": F.col("counted.repeated").cast("long")}
    return found.withColumns(counts).drop("counted")


def base_rules() -> list[Rule]:
    """Rules that every text must keep: enough words, and few of them in repeated passages."""
    return [
        Rule("few_words", F.col("n_words") < 20),
        Rule("repeated_passages", 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    ]


def corpus_rules() -> list[Rule]:
    """Rules for running text, over measured documents (see :func:`measured`)."""
    text, words, chars = F.col("text"), F.col("n_words"), F.col("word_chars")
    only = lambda kind: F.length(F.regexp_replace(text, rf"[^{kind}]+", ""))
    return base_rules() + [
        Rule("symbols", 10 * F.col("n_symbols") > words),
        Rule("word_length", (chars < 2 * words) | (chars > 15 * words)),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > 1 + only(r"\n")),
        Rule("few_letters", 10 * only(r"\p{L}") < 6 * chars),
        Rule("shouting", 2 * only(r"\p{Lu}") > chars),
        Rule("exclamations", 5 * only("!") > words),
    ]


def sampled(docs: DataFrame, most: int = SAMPLED_TEXTS) -> DataFrame:
    """About ``most`` rows of ``docs``."""
    return docs.sample(min(1.0, most / max(1, docs.count())), seed=12)


def by_rejections_per_cost(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` in the order to run them: most rejections for each second first, as measured on ``sample``."""
    drawn = materialised(sample, "quality_sample")

    def worth(rule: Rule) -> float:
        rejected = drawn.select(F.count_if(rule.broken))
        rejected.first()  # Compiles the rule's code, which is no part of its cost.
        start = time.perf_counter()
        count = rejected.first()[0]
        return count / (time.perf_counter() - start)

    return sorted(rules, key=worth, reverse=True)


def first_broken(rules: list[Rule]) -> Column:
    """Name of the first rule that a row breaks, or null. Later rules are not evaluated for it."""
    found = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        found = found.when(rule.broken, F.lit(rule.name))
    return found


def cascade(docs: DataFrame, rules: list[Rule], most: int = SAMPLED_TEXTS) -> DataFrame:
    """Measured ``docs`` with the column ``rejected_by``: the first rule broken, in the best order found, or null.

    About ``most`` rows are drawn to find that order.  An existing column of
    that name is replaced.  Rows are judged one by one, repeated ones too, and
    an empty table stays empty.
    """
    order = by_rejections_per_cost(measured(sampled(docs, most)), rules)
    return measured(docs).withColumn("rejected_by", first_broken(order))


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether it keeps all quality rules."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    base_failed = F.lit(False)
    for rule in base_rules():
        base_failed |= rule.broken
    return cascade(docs, corpus_rules()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"), "rejected_by",
    )
