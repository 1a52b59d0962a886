"""Toxicity of documents as multiple-instance learning.

Only whole documents are labelled.  Each sentence gets a probability from its
words, and the document's is their noisy-or: the chance that at least one
sentence offends.  Fitting that to document labels teaches the sentence scores,
which then locate the offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, packed, slices, table, unpacked

#: About so many labelled documents are learned from.
LABELLED_TEXTS = 5000

#: Features count if their words occur so often, once for each document.
SEEN_IN = 5

#: Hash buckets of word features.
BUCKETS = 1 << 18

#: Words that a task remembers the weights of.
REMEMBERED = 150_000

CHUNK_BYTES = 1 << 20

#: Words, and the signs that end a sentence. Doubled signs stand for emphasis and end none.
TOKEN = re.compile(r"[^\W\d_]+|(?<![.!?])[.!?](?![.!?])|\n")
SENTENCE = re.compile(r"(?:[^.!?\n]|[.!?]{2,})+[.!?]?")
ENDS = frozenset(".!?\n")


def features(word: str) -> list[int]:
    """Buckets of a lower-case word and its first 4, 5 and 6 letters, so inflected forms share evidence."""
    from xxhash import xxh32_intdigest

    return [xxh32_intdigest(x) % BUCKETS for x in (f"{word}$", word[:4], word[:5], word[:6])]


class Bags:
    """Sentences of texts as numbered words."""

    def __init__(self) -> None:
        self.index: dict[str, int] = dict.fromkeys(ENDS, 0)
        self.features = np.full((1, 4), BUCKETS, np.int32)

    def read(self, texts: list[str], learn_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word of each token, sentence of each token, document of each sentence, and features of all words."""
        tokens: list[str] = []
        ends = []
        for text in texts:
            tokens += TOKEN.findall(text.lower())
            tokens.append("\n")
            ends.append(len(tokens))
        words = np.fromiter(map(self.index.get, tokens, repeat(-1)), np.int64, len(tokens))
        known = self.features
        missing = np.flatnonzero(words < 0)
        if missing.size:
            lost = [tokens[i] for i in missing.tolist()]
            new = {word: i for i, word in enumerate(dict.fromkeys(lost), len(known))}
            words[missing] = list(map(new.__getitem__, lost))
            known = np.concatenate([known, np.array([features(word) for word in new], np.int32)])
            if len(self.index) < learn_words:
                self.index.update(new)
                self.features = known
        stops = words == 0
        sentences = np.cumsum(stops) - stops
        documents = np.repeat(np.arange(len(texts)), np.diff(np.concatenate([[0], np.cumsum(stops)[np.array(ends) - 1]])))
        return words[~stops], sentences[~stops], documents, known


def distinct_words(words: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each sentence's words once, in order of sentences."""
    pairs = np.unique(sentences << 32 | words)
    return pairs & 0xFFFFFFFF, pairs >> 32


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def noisy_or(logits: np.ndarray, documents: np.ndarray, count: int) -> np.ndarray:
    """Document probabilities: one minus the product of what each sentence leaves."""
    return -np.expm1(-np.bincount(documents, _softplus(logits), minlength=count))


class ToxicityModel:
    """Weights of word features, and the bias of a sentence."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, steps: int = 150) -> ToxicityModel:
        bags, parts, read, before = Bags(), [], 0, 0
        for i, j in slices(np.fromiter(map(len, texts), np.int64, len(texts)), CHUNK_BYTES):
            words, sentences, documents, _ = bags.read(texts[i:j], 1 << 62)
            parts.append((*distinct_words(words, sentences + before), documents + read))
            read, before = j, before + len(documents)
        words, sentences, documents = map(np.concatenate, zip(*parts))
        known = bags.features
        del bags, parts
        filled = np.unique(sentences)
        buckets, inverse = np.unique(known, return_inverse=True)
        inverse = inverse.reshape(-1, 4)
        theta, squares = np.zeros(len(buckets)), np.full(len(buckets), 1e-8)
        share = labels.mean()
        bias = np.log(max(share, 1e-3) * len(texts) / len(filled))
        balance = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
        uses = np.bincount(np.unique(documents[sentences] * len(known) + words) % len(known), minlength=len(known))
        rare = np.bincount(inverse.ravel(), np.repeat(uses, 4), minlength=len(buckets)) < SEEN_IN
        momentum = np.zeros(len(buckets))
        for step in range(steps):
            value = theta[inverse].sum(1)
            logits = bias + np.bincount(sentences, value[words], minlength=len(documents))[filled]
            total = np.bincount(documents[filled], _softplus(logits), minlength=len(texts))
            # What a sentence's probability adds to the loss: all of it in clean documents; in toxic ones the less,
            # the surer the document is already.
            pull = balance * np.where(labels == 1, -1 / np.maximum(np.expm1(np.minimum(total, 500)), 1e-6), 1.0)
            slope = np.zeros(len(documents))
            slope[filled] = pull[documents[filled]] / (1 + np.exp(-logits))
            bias -= 0.5 * np.tanh(slope.sum() / len(texts))
            by_word = np.bincount(words, slope[sentences], minlength=len(known))
            gradient = np.bincount(inverse.ravel(), np.repeat(by_word, 4), minlength=len(buckets)) / len(texts) + 1e-4 * theta
            momentum = 0.9 * momentum + 0.1 * gradient
            squares = 0.99 * squares + 0.01 * gradient**2
            theta -= 0.1 * momentum / (1 - 0.9 ** (step + 1)) / (np.sqrt(squares / (1 - 0.99 ** (step + 1))) + 1e-6)
            theta[rare] = 0
        weights = np.zeros(BUCKETS + 1, np.float32)
        weights[buckets] = theta
        weights[BUCKETS] = 0
        return cls(weights, float(bias))

    def logits(self, bags: Bags, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Logit of every sentence that has words, and its document."""
        words, sentences, documents, known = bags.read(texts, REMEMBERED)
        words, sentences = distinct_words(words, sentences)
        used, at = np.unique(words, return_inverse=True)
        value = self.weights[known[used]].sum(1)
        first = np.flatnonzero(np.diff(sentences, prepend=-1))
        if not len(first):
            return np.zeros(0), np.zeros(0, np.int64)
        return self.bias + np.add.reduceat(value[at], first), documents[sentences[first]]


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_TEXTS) -> ToxicityModel | None:
    """Learn from about ``most`` labelled documents, drawn by a hash of doc_id; None if no document is labelled.

    ``labels`` has doc_id and toxic (0 or 1); rows without a value are left
    out, and a document labelled twice counts as toxic if one label says so.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    count = known.count()
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, most / max(1, count))))
    # The drawn labels are few, by the parameter ``most``.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id").select("text", "toxic").toPandas()
    if sample.empty:
        return None
    return ToxicityModel.fit(sample["text"].fillna("").tolist(), sample["toxic"].to_numpy(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with the columns score (0 to 1) and offending (the sentences to blame) added.

    The whole text counts, and nothing but the text.  A null text, or one
    without words, scores 0, and so does every text without a model.  Columns
    of these two names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bags = Bags()

    def scored(texts: list[str]) -> Iterator[tuple[float, list[str]]]:
        logits, documents = shared.value.logits(bags, texts)
        scores = noisy_or(logits, documents, len(texts))
        for text, score in zip(texts, scores.tolist()):
            sentences = SENTENCE.findall(text) if score >= 0.5 else []
            if sentences:
                own, places = shared.value.logits(bags, sentences)
                blamed = set(places[own >= min(0.0, own.max(initial=-np.inf))].tolist())
                sentences = [s for i, s in enumerate(sentences) if i in blamed]
            yield score, sentences

    kind = pa.struct([("score", pa.float64()), ("offending", pa.list_(pa.string()))])

    @F.arrow_udf("score double, offending array<string>")
    def predicted(texts: pa.Array) -> pa.Array:
        # Only a part of the batch is held as Python strings at a time.
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        parts = (scored(texts.slice(i, j - i).to_pylist()) for i, j in slices(sizes, CHUNK_BYTES))
        return pa.array([{"score": score, "offending": offending} for part in parts for score, offending in part], kind)

    if model is None:
        return docs.withColumns({"score": F.lit(0.0), "offending": F.array().cast("array<string>")})
    found = docs.withColumn("_found", predicted(F.coalesce("text", F.lit(""))))
    return found.withColumns({"score": F.col("_found.score"), "offending": F.col("_found.offending")}).drop("_found")


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from four fifths of the labelled ones."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    found = score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Filter stage: drop documents that score as toxic."""
    model = fit_toxicity(docs, table(spark, tables_dir, "labels"))
    return unpacked(score_toxicity(packed(docs), model).where("score < 0.5"), docs.columns)
