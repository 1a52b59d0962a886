"""Document fingerprints from the terms that tell documents apart.

Terms count if the share of documents holding them lies in a band: neither
filler words nor words of one document.  Each randomised subset of that lexicon
yields one hash, over the document's sorted distinct terms in the subset.  Equal
texts agree in every hash; edited ones still agree in the subsets that the edit
has not touched.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import materialised, rows, table

#: Terms are kept if this share of all documents holds them, from and to.
BAND = (2e-4, 0.2)

#: The lexicon is cut off at so many terms, the commonest of the band first.
LEXICON = 400_000

#: Randomised subsets of the lexicon that a fingerprint has a 16-bit hash of.
SUBSETS = 64

COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
NAMES = [column.split()[0] for column in COMPARED.split(", ")]

CHUNK_BYTES = 2 << 20


def terms(text: bytes) -> set[bytes]:
    """Distinct words of a text, with A to Z in lower case."""
    return set(text.lower().split())


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Number of documents that hold each term, by the term's 64-bit hash."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        def emit(counts: Counter) -> pa.RecordBatch:
            hashes = np.fromiter(map(xxh3_64_intdigest, counts), np.uint64, len(counts)).view(np.int64)
            return pa.RecordBatch.from_pydict({"term": hashes, "n": np.fromiter(counts.values(), np.int64, len(counts))})

        counts: Counter = Counter()
        for batch in batches:
            for (texts,) in rows(batch, CHUNK_BYTES, "text"):
                for text in texts:
                    counts.update(terms(text))
                if len(counts) > 500_000:
                    yield emit(counts)
                    counts = Counter()
        yield emit(counts)

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(text).mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND, most: int = LEXICON) -> np.ndarray:
    """Sorted hashes of the terms in the band: at most ``most``, so it can go to every task."""
    count = docs.count()
    low, high = max(2, band[0] * count), max(2, band[1] * count)
    kept = document_frequencies(docs).where((F.col("n") >= low) & (F.col("n") <= high))
    levels = (F.log2("n") * 8).cast("int")
    kept = materialised(kept.withColumn("level", levels), "lexicon")
    total, least = 0, 0
    for level in kept.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += level["count"]
        if total > most:
            least = level["level"] + 1
            break
    found = kept.where(F.col("level") >= least).select("term").toPandas()["term"].to_numpy(np.int64)
    return np.sort(found.view(np.uint64))


def fingerprint(text: bytes, known: np.ndarray) -> str:
    """Hashes of a text's terms in each lexicon subset, for three densities of subsets.

    Subset ``i`` of density ``d`` holds each term with a chance of 2**-d.  The
    density follows the number of terms, so that about half the subsets get a
    term.  Texts without a term of the lexicon use all their terms.  The
    fingerprint of a text without words is empty.
    """
    from xxhash import xxh3_64_intdigest

    words = terms(text)
    if not words:
        return ""
    hashes = np.sort(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
    if len(known):
        inside = hashes[known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes]
        hashes = inside if len(inside) else hashes
    density = max(6, len(hashes).bit_length())
    parts = []
    for d in (density, density + 1, density + 2):
        slots = (hashes >> np.uint64(16)) % np.uint64(1 << d)
        own = np.flatnonzero(slots < SUBSETS)
        own = own[np.argsort(slots[own], kind="stable")]
        found = np.zeros(SUBSETS, ">u2")
        bounds = np.flatnonzero(np.diff(slots[own].astype(np.int64), prepend=-1, append=SUBSETS)).tolist()
        for i, j in zip(bounds, bounds[1:]):
            found[int(slots[own[i]])] = xxh3_64_intdigest(hashes[own[i:j]].tobytes()) % 0xFFFF + 1
        parts.append(f"{d}:{found.tobytes().hex()}")
    return " ".join(parts)


def likeness(first: str, second: str) -> float:
    """Share of lexicon subsets with equal hashes, among those where either text has a term (0 to 1).

    Two empty fingerprints are alike.  Texts whose numbers of terms differ by a
    factor of less than four are always compared; from a factor of eight on they get 0.
    """
    if first == second:
        return 1.0
    own = dict(part.split(":") for part in first.split())
    for part in second.split():
        density, hashes = part.split(":")
        if density in own:
            a, b = (np.frombuffer(bytes.fromhex(x), ">u2") for x in (own[density], hashes))
            either = np.count_nonzero(a | b)
            return float(np.count_nonzero((a == b) & (a > 0)) / either) if either else 0.0
    return 0.0


def fingerprint_documents(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``docs`` with the column fingerprint added, from the whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("string")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fingerprint(text, shared.value))

    return docs.withColumn("fingerprint", found(F.coalesce("text", F.lit("")).cast("binary")))


def with_successors(docs: DataFrame) -> DataFrame:
    """Documents dealt to buckets of neighbouring doc_ids, each bucket followed by the row after its last.

    Order is by falling doc_id; after the last document comes the first.  Rows
    have the columns bucket, guest, doc_id and text, sorted in that order; a
    guest is the document that follows a bucket's own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / buckets for i in range(1, buckets)], 0.1 / buckets)))
    bucket = F.size(F.filter(F.lit(bounds or [0.0]).cast("array<double>"), lambda b: b <= F.col("doc_id"))).alias("bucket")
    # One row for each bucket.
    last = docs.select("doc_id", bucket).groupBy("bucket").agg(F.max("doc_id").alias("doc_id")).orderBy("bucket").collect()
    targets = [(r["doc_id"], last[(i + 1) % len(last)]["bucket"]) for i, r in enumerate(last)]
    guests = F.broadcast(spark.createDataFrame(targets, "doc_id long, bucket int"))
    own = docs.select(bucket, F.lit(False).alias("guest"), "doc_id", "text")
    visiting = docs.join(guests, "doc_id").select("bucket", F.lit(True).alias("guest"), "doc_id", "text")
    return own.union(visiting).repartition("bucket").sortWithinPartitions("bucket", "guest", F.desc("doc_id"), "text")


def edit_robustness(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """How well fingerprints survive an edit and tell neighbours apart.

    A document's edited text has its last third replaced by the beginning of
    the next document in falling order of doc_id.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    Null texts count as empty.  Rows that share a doc_id are all kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for part in rows(batch, CHUNK_BYTES, "bucket", "guest", "doc_id", "text"):
                out = []
                for bucket, guest, doc_id, text in zip(*part):
                    own = None
                    if not guest or before:
                        own = fingerprint(text.encode(), shared.value)
                    if before:
                        _, last_id, last_text, last = before
                        kept = len(last_text) - len(last_text) // 3
                        edited = (last_text[:kept] + text[: len(last_text) // 3]).encode()
                        changed = fingerprint(edited, shared.value)
                        digest = hashlib.sha256(edited).hexdigest()
                        near = likeness(last, changed), likeness(last, own)
                        out.append((last_id, len(last_text), digest, last, changed, *near))
                    before = None if guest else (bucket, doc_id, text, own)
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=NAMES)

    return with_successors(docs).mapInArrow(compared, COMPARED)


def corpus_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, its edited text and its neighbour, with a lexicon of the whole corpus."""
    docs = table(spark, tables_dir, "documents")
    return edit_robustness(docs, lexicon(docs))
