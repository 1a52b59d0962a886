"""Language identification in two steps: the language family first, then the language within it.

Texts are described by the shares of their hashed byte trigrams.  Linear support
vector machines compare families pairwise; within the winning family, others
compare its languages one against one.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, packed, slices, table, unpacked

#: Families of closely related languages. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indic": ["hi", "bn", "mr", "ne", "ur", "gu", "pa"],
}

#: Hash buckets of trigrams.
BUCKETS = 4096

#: About so many texts of each language are learned from.
TEXTS_PER_LANGUAGE = 500

#: Bytes of text described at once.
CHUNK_BYTES = 1 << 20

UNDETERMINED = "und"

_BLANKED = np.arange(256, dtype=np.uint8)
_BLANKED[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """``weights[:, i]`` and ``bias[i]`` decide between ``contests[i]``: a positive margin is for the first name."""

    languages: tuple[str, ...]
    contests: tuple[tuple[str, str], ...]
    weights: np.ndarray
    bias: np.ndarray


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), f"family of {language}")


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte trigram of lower-case texts, and where each text's begin. Signs count as blanks."""
    data = _BLANKED[np.frombuffer(b" " + b"  ".join(texts) + b"   ", np.uint8)].astype(np.uint32)
    codes = (data[:-2] * 0x9E3779B1 ^ data[1:-1] * 0x85EBCA6B ^ data[2:] * 0xC2B2AE35) >> 19
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    return codes % BUCKETS, np.cumsum(lengths) - lengths


def fit_svm(points: np.ndarray, sides: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine (squared hinge loss), by accelerated gradient steps.

    Both sides weigh the same, however many points they have.
    """
    points = np.hstack([points, np.ones((len(points), 1), np.float32)])
    sides = sides.astype(np.float32)
    share = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum())).astype(np.float32)
    rate = np.float32(1 / (penalty + 2 * float((share * (points**2).sum(1)).sum())))
    weights = ahead = np.zeros(points.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sides * (points @ ahead))
        new = ahead - rate * (np.float32(penalty) * ahead - 2 * points.T @ (share * sides * slack))
        weights, ahead = new, new + np.float32(step / (step + 3)) * (new - weights)
    return weights[:-1], float(weights[-1])


def _lower_bytes() -> Column:
    return F.lower(F.coalesce("text", F.lit(""))).cast("binary").alias("text")


def fit_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` texts of each value of ``lang``, drawn by a hash of doc_id.

    Rows without text or lang are left out.
    """

    known = docs.where("lang is not null and text rlike '\\\\p{L}'")
    counts = {r["lang"]: r["count"] for r in docs.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), (), np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    # Few texts, by the parameter ``per_language``.
    sample = known.where(drawn).orderBy("doc_id").select("lang", _lower_bytes()).toPandas()
    if sample.empty:
        return LanguageModel((), (), np.zeros((BUCKETS, 0)), np.zeros(0))
    languages = sorted(sample["lang"].unique())
    texts = [bytes(t) for t in sample["text"]]
    shares = np.stack([np.bincount(trigrams([t])[0], minlength=BUCKETS) * (100 / (len(t) + 2)) for t in texts]).astype(np.float32)
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of(language), []).append(language)
    contests = [(a, b, families[a], families[b]) for a, b in combinations(sorted(families), 2)]
    contests += [(a, b, [a], [b]) for members in families.values() for a, b in combinations(members, 2)]
    weights, bias = np.zeros((BUCKETS, len(contests)), np.float32), np.zeros(len(contests))
    for i, (_, _, first, second) in enumerate(contests):
        own = sample["lang"].isin(first + second).to_numpy()
        sides = np.where(sample["lang"].isin(first).to_numpy()[own], 1.0, -1.0)
        weights[:, i], bias[i] = fit_svm(shares[own], sides)
    return LanguageModel(tuple(languages), tuple(c[:2] for c in contests), weights, bias)


def _winners(margins: np.ndarray, model: LanguageModel, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index into ``names`` of each row's winner, and the probability that it beats its closest rival."""
    votes = np.zeros((len(margins), len(names)))
    least = np.full((len(margins), len(names)), np.inf)
    for i, (a, b) in enumerate(model.contests):
        if a in names and b in names:
            for name, margin in ((a, margins[:, i]), (b, -margins[:, i])):
                k = names.index(name)
                votes[:, k] += (margin > 0) + 1e-3 * np.tanh(margin)
                least[:, k] = np.minimum(least[:, k], margin)
    best = votes.argmax(1)
    return best, 1 / (1 + np.exp(-4 * np.minimum(least[np.arange(len(best)), best], 20)))


def decide(texts: list[bytes], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and score of lower-case texts."""
    codes, starts = trigrams(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    sums = np.stack([np.add.reduceat(w[codes], starts) for w in model.weights.T], 1) if model.contests else np.zeros((len(texts), 0))
    margins = sums * (100 / lengths[:, None]) + model.bias
    families = sorted({family_of(x) for x in model.languages})
    family, score = _winners(margins, model, families)
    names = np.empty(len(texts), object)
    for i, name in enumerate(families):
        own = np.flatnonzero(family == i)
        members = [x for x in model.languages if family_of(x) == name]
        best, inner = _winners(margins[own], model, members)
        names[own] = np.array(members, object)[best]
        score[own] *= inner
    return names.tolist(), score


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns lang_pred and score (0 to 1) added, from the whole text alone.

    Texts that are null or hold no letter get ``und`` and score 0, and so do
    all texts if the model has learned no language.  Columns of these two names
    are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        names, scores = [], []
        for i, j in slices(sizes, CHUNK_BYTES):
            name, score = decide(texts.slice(i, j - i).to_pylist(), shared.value)
            names += name
            scores += score.tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", predicted(_lower_bytes()))
    return found.withColumns({
        "lang_pred": F.when(lettered, F.col("_found.lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(lettered, F.col("_found.score")).otherwise(0.0),
    }).drop("_found")


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Filter stage: drop documents whose language can't be told; give those without lang the predicted one.

    If no document has a lang to learn from, only texts that are null or hold no letter are dropped.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(packed(docs), model).where(F.col("lang_pred") != UNDETERMINED)
    return unpacked(found, docs.columns, lang=F.coalesce("_own.lang", "lang_pred"))
