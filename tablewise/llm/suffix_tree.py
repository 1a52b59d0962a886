"""A language model that remembers contexts of variable length: a probabilistic suffix tree over words.

Contexts of one to :data:`DEPTH` words are kept if the words that follow them
differ enough from those that follow the context's own suffix.  A word is
scored in the longest kept context that ends before it; each context's
distribution is smoothed with its suffix's, down to the plain word counts.

The tree is a table that grows with the corpus.  Words and sequences go by
64-bit hashes.  A text's score is a sum over its sequences, so texts and tree
are joined by sequence; only the commonest sequences are looked up in memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import PassingTable, shuffles_dropped

from .common import fold, materialised, rows, table, text_bytes

#: Words of the longest context.
DEPTH = 2

#: A sequence of words is learned if it was seen so often, however large the corpus is.
LEAST = 2

#: A context is kept if its followers' divergence from its suffix's, times its count, reaches this (in nats).
DIVERGENCE = 4.0

#: Sequences that tasks look up in memory, at most; all others are joined.
COMMON = 250_000

#: Parts that the others are joined in, one after another: only one part's sequences are on disk at a time.
JOINED_PARTS = 4

#: Bits of a filter, as a power of two. It spares joins for most sequences that a table doesn't hold.
FILTER_BITS = 27

CHUNK_BYTES = 4 << 20

END = b""


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, and the end symbol."""
    return [*text.lower().split(), END]


def joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of each sequence, from those of its words but the last and of its words but the first."""
    a, b = context.view(np.uint64), suffix.view(np.uint64)
    mixed = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x165667B19E3779F9)
    return (mixed ^ (mixed >> np.uint64(30))).view(np.int64)


def word_keys(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def sequences(texts: list[bytes], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 1: the text that each sequence is in, its key, and the keys of its context and suffix."""
    words = list(map(words_of, texts))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = word_keys([word for own in words for word in own])
    yield owner, keys, keys, keys
    for before in range(1, longest):
        context, suffix = np.concatenate([keys[:1], keys[:-1]]), keys
        keys = joined(context, suffix)
        whole = place >= before
        yield owner[whole], keys[whole], context[whole], suffix[whole]


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each slot of hashes that ``keys`` has a key in; its size is the same for all tables."""
    size = 1 << (FILTER_BITS - 6)

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            slots = np.unique(batch.column("key").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            for own in np.split(slots, np.flatnonzero(np.diff(slots // size)) + 1):
                if len(own):
                    blocks.setdefault(int(own[0]) // size, np.zeros(size, bool))[own % size] = True
        for block, used in blocks.items():
            yield pa.RecordBatch.from_pydict({"block": [block], "bits": [np.packbits(used, bitorder="little").tobytes()]})

    found = np.zeros((64, size // 8), np.uint8)
    # At most 64 rows, whatever the table's size.
    dealt = keys.select("key").repartition(F.shiftrightunsigned("key", 58))
    with shuffles_dropped(keys.sparkSession):
        for row in dealt.mapInArrow(filled, "block long, bits binary").collect():
            found[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that the filtered table surely doesn't hold."""
    slots = keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


@dataclass
class SuffixTree:
    """``values`` has for each key what a sequence adds to a text: known (1 for words), base and more (log10).

    ``tokens`` and ``distinct`` describe the training tokens.
    """

    values: DataFrame
    tokens: int
    distinct: int

    @property
    def unseen(self) -> float:
        """Log10 probability of a word that was never seen."""
        return float(np.log10(0.5 / (self.tokens + 0.5 * (self.distinct + 1))))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs, by its key: the words of all texts, and one end for each text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": word_keys(list(counts)), "n": np.fromiter(counts.values(), np.int64, len(counts))})

        counts: Counter = Counter()
        for batch in batches:
            for (texts,) in rows(batch, CHUNK_BYTES, "text"):
                for text in texts:
                    counts.update(words_of(text))
                if len(counts) > 400_000:
                    yield emit(counts)
                    counts = Counter()
        yield emit(counts)

    counts = docs.select(text_bytes().alias("text")).mapInArrow(counted, "key long, n long")
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def _count_sequences(docs: DataFrame, below: DataFrame, length: int) -> DataFrame:
    """key, context, suffix and n of the sequences of ``length`` words seen :data:`LEAST` times or more.

    ``below`` has those of one word less, which both parts of a sequence must be among.
    """
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(below.where(F.col("n") >= LEAST)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def emit() -> pa.RecordBatch:
            pairs = np.concatenate(held)
            order = np.lexsort(pairs.T)
            pairs = pairs[order]
            starts = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]).any(1))[: len(pairs)])
            counts = np.diff(np.append(starts, len(pairs)))
            return pa.RecordBatch.from_pydict({"context": pairs[starts, 0], "suffix": pairs[starts, 1], "n": counts})

        for batch in batches:
            for (texts,) in rows(batch, CHUNK_BYTES, "text"):
                *_, (_, _, context, suffix) = sequences(texts, length)
                own = may_hold(shared.value, context) & may_hold(shared.value, suffix)
                held.append(np.stack([context[own], suffix[own]], 1))
                size += len(held[-1])
                if size > 4_000_000:
                    yield emit()
                    held, size = [], 0
        if held:
            yield emit()

    @F.pandas_udf("long")
    def key(context: pd.Series, suffix: pd.Series) -> pd.Series:
        return pd.Series(joined(context.to_numpy(np.int64), suffix.to_numpy(np.int64)))

    found = docs.select(text_bytes().alias("text")).mapInArrow(counted, "context long, suffix long, n long")
    found = found.groupBy("context", "suffix").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)
    return found.withColumn("key", key("context", "suffix"))


def fit_suffix_tree(docs: DataFrame, counts: DataFrame, depth: int = DEPTH) -> SuffixTree:
    """Learn from every text of ``docs``; ``counts`` is its :func:`count_words`."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    tree = SuffixTree(counts, total["n"], total["distinct"])
    none = F.lit(0.0)
    base = F.log10((F.col("n") + 0.5) / F.lit(tree.tokens + 0.5 * (tree.distinct + 1)))
    # Sequences of one length: key, n, and the log10 probability of the last word after the others.
    below = counts.select("key", "n", base.alias("score"))
    parts = [below.select("key", "n", F.lit(1).alias("known"), (F.col("score") - tree.unseen).alias("base"), none.alias("more"))]
    kept = []
    for length in range(2, depth + 2):
        # Each step's table is dropped as soon as the next one is written.
        counted = PassingTable(_count_sequences(docs, below, length), "word_sequences")
        lower = below.select(F.col("key").alias("suffix"), F.col("score").alias("lower"))
        lowered = PassingTable(counted.rows.join(lower, "suffix").drop("suffix"), "word_suffixes")
        counted.drop()
        contexts = lowered.rows.groupBy("context").agg(F.count("*").alias("kinds"), F.sum("n").alias("kept"))
        contexts = contexts.join(below.select(F.col("key").alias("context"), F.col("n").alias("uses")), "context")
        contexts = contexts.selectExpr("context", "uses", "uses - kept + kinds AS rest", "uses + kinds AS total")
        chance = F.log10((F.col("n") + F.col("rest") * F.pow(F.lit(10.0), "lower")) / F.col("total"))
        chances = PassingTable(lowered.rows.join(contexts, "context").withColumn("chance", chance), "word_chances")
        lowered.drop()
        gain = F.sum(F.col("n") * (F.col("chance") - F.col("lower"))) * float(np.log(10))
        backoff = F.log10(F.first("rest") / F.first("total"))
        stays = chances.rows.groupBy("context").agg(gain.alias("gain"), backoff.alias("backoff"), F.first("uses").alias("uses"))
        stays = PassingTable(stays.where(F.col("gain") >= DIVERGENCE).drop("gain"), "word_contexts")
        found = chances.rows.select("key", "n", "context", "lower", "chance").join(stays.rows.select("context", "backoff"), "context", "left")
        score = F.when(F.col("backoff").isNotNull(), F.col("chance")).otherwise(F.col("lower"))
        more = F.col("chance") - F.col("lower") - F.col("backoff")
        scores = PassingTable(found.select("key", "n", score.alias("score"), more.alias("more")), "word_scores")
        chances.drop()
        below = scores.rows
        parts.append(below.where("more IS NOT NULL").select("key", "n", F.lit(0), none, "more"))
        parts.append(stays.rows.select("context", "uses", F.lit(0), none, "backoff"))
        kept += stays, scores
    values = reduce(DataFrame.union, parts).groupBy("key").agg(
        F.max("n").alias("n"), F.max("known").alias("known"), F.sum("base").alias("base"), F.sum("more").alias("more")
    )
    tree.values = materialised(values, "suffix_tree")
    for passing in kept:
        passing.drop()
    return tree


def _common(values: DataFrame, most: int) -> pd.DataFrame:
    """The commonest sequences, at most ``most``, sorted by key."""
    levels = values.groupBy((F.log2("n") * 16).cast("int").alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, 0
    for level in levels:
        total += level["count"]
        if total > most:
            least = level["level"] + 1
            break
    return values.where((F.log2("n") * 16).cast("int") >= least).select("key", "known", "base", "more").toPandas().sort_values("key")


def score_documents(docs: DataFrame, tree: SuffixTree, counts: DataFrame) -> DataFrame:
    """``docs`` with n_tokens, n_known, base_score and score added, from the whole text.

    Both scores are log10 probabilities: by word counts alone, and by the
    tree, which holds the ``counts`` too.  A null text counts as empty and
    consists of its end.  Rows that share keys are scored one by one.  Columns
    of these names are replaced.
    """
    common = _common(tree.values, COMMON)
    common = [common[name].to_numpy() for name in ("key", "known", "base", "more")]
    shared = docs.sparkSession.sparkContext.broadcast((common, key_filter(tree.values)))
    unseen = tree.unseen
    docs = docs.drop("n_tokens", "n_known", "base_score", "score")
    names = [name for name in docs.columns if name != "text"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ((common, *values), bits), row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            for (texts,) in rows(batch, CHUNK_BYTES, "_text"):
                sums, others = np.zeros((3, len(texts))), []
                for length, (owner, keys, _, _) in enumerate(sequences(texts, DEPTH + 1), 1):
                    if length == 1:
                        sizes = np.bincount(owner, minlength=len(texts))
                    at = np.minimum(np.searchsorted(common, keys), max(0, len(common) - 1))
                    hit = common[at] == keys if len(common) else np.zeros(len(keys), bool)
                    for total, value in zip(sums, values):
                        total += np.bincount(owner[hit], value[at[hit]], minlength=len(texts))
                    other = ~hit & may_hold(bits, keys)
                    others.append((owner[other], keys[other]))
                owner, keys = map(np.concatenate, zip(*others))
                order = np.argsort(owner, kind="stable")
                starts = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
                added = {
                    "_row": np.arange(row, row + len(texts)), "_keys": pa.ListArray.from_arrays(starts, keys[order]), "n_tokens": sizes,
                    "_known": sums[0].astype(np.int64), "_base": sums[1] + unseen * sizes, "_more": sums[2],
                }
                own = batch.slice(done, len(texts))
                yield pa.RecordBatch.from_pydict({**{name: own.column(name) for name in names}, **added})
                row, done = row + len(texts), done + len(texts)

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    schema = f"{kinds}_row long, _keys array<long>, n_tokens long, _known long, _base double, _more double"
    found = materialised(docs.select(*names, text_bytes().alias("_text")).mapInArrow(scored, schema), "scored_texts")
    others = found.select("_row", F.explode("_keys").alias("key"))
    sums = []
    for part in range(JOINED_PARTS):
        own = F.pmod("key", F.lit(JOINED_PARTS)) == part
        met = others.where(own).join(tree.values.where(own).drop("n"), "key").groupBy("_row")
        sums.append(materialised(met.agg(*(F.sum(name).alias(name) for name in ("known", "base", "more"))), "joined_sequences"))
    rest = reduce(DataFrame.union, sums).groupBy("_row").agg(*(F.sum(name).alias(f"_{name}_rest") for name in ("known", "base", "more")))
    whole = lambda name: F.col(f"_{name}") + F.coalesce(f"_{name}_rest", F.lit(0))
    return found.drop("_keys").join(rest, "_row", "left").select(
        *names, "n_tokens", whole("known").alias("n_known"), whole("base").alias("base_score"), (whole("base") + whole("more")).alias("score")
    )


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a tree learned from four fifths of them."""
    held_out = fold("doc_id", 5) == 1
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    known = docs.where("not held_out")
    counts = materialised(count_words(known), "word_counts")
    tree = fit_suffix_tree(known, counts)
    found = score_documents(docs, tree, counts)
    columns = "doc_id", "held_out", "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    return found.select(*columns)
