"""Byte-level BPE written with Spark's higher-order functions.

A word is a string with one sign for each of its tokens, at first one for each
byte.  The sign of token ``i`` is the character ``i + 1``, so signs sort by rank.
A fold merges the pair of lowest rank everywhere in the word, until none is left.
Common words are folded once for the corpus, all others once for each block of
texts; their tokens are then put together again as texts.
"""

from __future__ import annotations

import base64
import json
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import rows, table, tokenizer_file

#: How texts are split before merging, for the vocabulary ``byte_bpe_50k.tiktoken``.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text whose distinct words are encoded together.
BLOCK_BYTES = 4 << 20

#: Words that tasks hold with their tokens, at most, and bytes of each: those seen more than once in a sample of
#: about so many bytes of text. They only save work; words that are not among them are folded where they occur.
COMMON, COMMON_BYTES, SAMPLE_BYTES = 200_000, 32, 16 << 20

#: Parts that :data:`PATTERN` splits one by one as it would split the text, and where that doesn't hold.
PART, RUN_OF_SPACE = re.compile(" ?[^ ]+"), re.compile(r" (?:\s|\Z)")

#: Tokens of a word that counts as long.
LONG = 500

#: Buckets of the rank map.
BUCKETS = 1 << 15


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_map(ranks: dict[bytes, int]) -> Column:
    """Literal map from each pair of signs that can merge to the merged token's sign and the pair, in hashed buckets."""
    buckets: list[dict[str, str]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            a, b = ranks.get(token[:i]), ranks.get(token[i:])
            if a is not None and b is not None:
                buckets[((a + 1) * 31 + (b + 1) * 8191) % BUCKETS][chr(a + 1) + chr(b + 1)] = chr(rank + 1) + chr(a + 1) + chr(b + 1)
    return F.from_json(F.lit(json.dumps(buckets, ensure_ascii=False)), "array<map<string,string>>")


def merge_all(word: Column, merges: Column) -> Column:
    """Fold ``word`` until no two neighbouring tokens can merge.

    Merging all places of the lowest pair at once is the same as merging them
    one by one from the left: a merged token only takes part in higher ranks.
    """

    def candidate(pair: Column) -> Column:
        bucket = F.get(merges, (F.ascii(pair) * 31 + F.ascii(F.substring(pair, 2, 1)) * 8191) % BUCKETS)
        return F.element_at(bucket, pair)

    def step(state: Column, _: Column) -> Column:
        word = state["word"]
        # What is used several times is an element of an array, so it is worked out once.
        near = F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda i: F.substring(word, i, 2))
        # A substring costs as much as its place, so pairs of long words are found in two passes.
        even, odd = (F.regexp_extract_all(w, F.lit("(?s)(..)")) for w in (word, F.substring(word, 2, 2**31 - 1)))
        pairs = F.when(F.length(word) > LONG, F.concat(even, odd)).otherwise(near)
        best = F.array(F.array_min(F.transform(pairs, candidate)))
        return F.when(state["done"], state).otherwise(F.get(F.transform(best, lambda own: merged(word, own)), 0))

    def merged(word: Column, best: Column) -> Column:
        new = F.coalesce(F.replace(word, F.substring(best, 2, 2), F.substring(best, 1, 1)), word)
        return F.struct(new.alias("word"), (best.isNull() | (F.length(new) < 2)).alias("done"))

    start = F.struct(word.alias("word"), (F.length(word) < 2).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))), start, step, lambda s: s["word"])


def decode(ids: np.ndarray, pieces: list[bytes]) -> bytes:
    """Bytes of token ids: the pieces one after another."""
    return b"".join(map(pieces.__getitem__, ids.tolist()))


def spread(values: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Values of ``rows``, one row after another, where row i holds the next ``sizes[i]`` of all ``values``."""
    own = sizes[rows]
    starts = (np.cumsum(sizes) - sizes)[rows] - (np.cumsum(own) - own)
    return values[np.repeat(starts, own) + np.arange(own.sum())]


def tokens_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of folded words, one after another, and the number of ids of each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4") - np.uint32(1), np.fromiter(map(len, words), np.int64, len(words))


def common_words(texts: DataFrame, pattern: str, signs: dict[int, str], merges: Column) -> tuple[list[str], list[str]]:
    """Common words of a sample of ``texts``, and the same folded."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        find = regex.compile(pattern).findall
        for batch in batches:
            for _, texts in rows(batch, BLOCK_BYTES, "doc_id", "text"):
                counts = Counter(word for text in texts for word in find(text) if len(word.encode()) <= COMMON_BYTES)
                folded = [word.encode().decode("latin-1").translate(signs) for word in counts]
                columns = [pa.array([*counts], pa.string()), pa.array(folded, pa.string()), pa.array([*counts.values()], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "signs", "n"])

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sample = texts.sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=1)
    counted = sample.mapInArrow(count, "word string, signs string, n long").groupBy("word", "signs").agg(F.sum("n").alias("n"))
    common = counted.where("n > 1").orderBy(F.desc("n"), "word").limit(COMMON)
    tasks = texts.sparkSession.sparkContext.defaultParallelism
    found = common.repartition(4 * tasks, "word").select("word", merge_all(F.col("signs"), merges).alias("folded")).toArrow()
    return found["word"].to_pylist(), found["folded"].to_pylist()


def encode_and_decode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit numbers) and decoded (the bytes behind the ids) of every text.

    A null text counts as empty and has no ids.  Rows that share a doc_id are
    encoded one by one.  Special strings are ordinary text.  Other columns are
    left out.  The vocabulary may hold up to 55,000 tokens.
    """
    ranks = read_ranks(ranks_path)
    if max(ranks.values()) >= 55_000:
        raise ValueError(f"{ranks_path} holds more than 55,000 tokens")
    signs = {byte: chr(ranks[bytes([byte])] + 1) for byte in range(256)}
    merges = rank_map(ranks)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    share = docs.sparkSession.sparkContext.broadcast
    pieces = share([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])])
    known, folded = common_words(texts, pattern, signs, merges)
    common, common_tokens = share({word: i for i, word in enumerate(known)}), share(tokens_of(folded))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        find = regex.compile(pattern).findall
        for batch in batches:
            for doc_ids, texts in rows(batch, BLOCK_BYTES, "doc_id", "text"):
                parts: dict[str, int] = {}
                places = []
                for text in texts:
                    own = [text] if pattern != PATTERN or RUN_OF_SPACE.search(text) else PART.findall(text)
                    places.append(np.fromiter((parts.setdefault(part, len(parts)) for part in own), np.int64, len(own)))
                words: dict[str, int] = {}
                inside, sizes = [], np.zeros(len(parts), np.int64)
                for i, part in enumerate(parts):
                    found = find(part)
                    sizes[i] = len(found)
                    for word in found:
                        place = common.value.get(word)
                        inside.append(words.setdefault(word, len(common.value) + len(words)) if place is None else place)
                yield pa.RecordBatch.from_pydict({
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "counts": pa.array([[int(sizes[own].sum()) for own in places]], pa.list_(pa.int64())),
                    "places": [spread(np.array(inside, np.uint32), sizes, np.concatenate(places)).tobytes()],
                    "words": pa.array([[w.encode().decode("latin-1").translate(signs) for w in words]], pa.list_(pa.string())),
                })

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            tokens, sizes = map(np.concatenate, zip(common_tokens.value, tokens_of(block["words"])))
            places = np.frombuffer(block["places"], np.uint32)
            ends = np.concatenate([[0], np.cumsum(sizes[places])])[np.cumsum(block["counts"])]
            ids = np.split(spread(tokens, sizes, places), ends[:-1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "ids": [x.tobytes() for x in ids], "decoded": [decode(x, pieces.value) for x in ids],
            })

    blocks = texts.mapInArrow(split, "doc_ids array<long>, counts array<long>, places binary, words array<string>")
    words = F.transform("words", lambda word: merge_all(word, merges)).alias("words")
    return blocks.select("doc_ids", "counts", "places", words).mapInArrow(join, "doc_id long, ids binary, decoded binary")


def corpus_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the corpus, decode it again, and list digests of both sides."""
    found = encode_and_decode(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
