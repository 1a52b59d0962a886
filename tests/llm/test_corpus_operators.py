"""Corpus operators against brute-force versions and exact round trips, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tablewise.llm import ann, bpe, imatch, language, ngram_join, packing, pii, suffix_tree, token_files, toxicity
from tablewise.llm.common import tokenizer_file
from tablewise.llm.pieces import PieceEncoder
from tablewise.session import shared_dir

WORDS = "river stone quiet lamp over under green walks the a of and to old house".split()


def sentence(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


#: Made up for the tests: empty and null texts, odd white space, a long text, copies and near copies.
TEXTS = [
    sentence(1, 60), sentence(1, 60), sentence(1, 59) + " changed", sentence(2, 40), None, "", "   \n", "one two", "One TWO",
    "don't  stop\n\n é x́ ½ 日本語 <|endoftext|>", sentence(3, 4000), "!!! ???", sentence(4, 5),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, node string")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_equal_whole_texts(name):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    letters = random.Random(5)
    texts = [t or "" for t in TEXTS] + ["".join(letters.choices(" \n\t\x01'sStre.,!_-12é́\xa0\x1c", k=50)) for _ in range(500)]
    encoder = PieceEncoder(tokenizer_file(name), remembered=50)
    for _ in range(2):
        ids, counts = encoder.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_ordinary_texts_are_cut_at_spaces_alone(monkeypatch):
    encoder = PieceEncoder(tokenizer_file("byte_bpe_50k.json"))
    ordinary = ["A word, and\nanother one.", "the cat's 12 hats", "", "é 中文 naïve_x --"]
    loose = ["two  spaces", " first", "last ", "a \n b", "tab\t x", "  y", " "]
    for texts in (loose, ordinary + loose):
        ids, counts = encoder.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(encoder, "find", None)
    assert encoder.encode(ordinary)[1].tolist() == [len(encoder.tokenizer.encode(t, add_special_tokens=False).ids) for t in ordinary]


def test_numbers_survive_packing():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    assert token_files.unpack_numbers(*token_files.pack_numbers(numbers), len(numbers)).tolist() == numbers.tolist()


def test_token_files_keep_order_and_ids(spark, docs, no_docs, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{tmp_path}/files", path, end_id=2)
    start = 0
    for row in token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("doc_id").collect():
        ids, _ = PieceEncoder(path).encode([TEXTS[row.doc_id] or ""])
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids.tolist(), 2]
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        start += row.n_tokens
    token_files.write_token_files(no_docs, f"{tmp_path}/none", path, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packing_covers_every_token_once():
    sizes = [random.Random(i).randint(1, 300) for i in range(400)] + [64, 128, 1]
    covered = Counter()
    lengths = []
    for sequence in packing.pack(sizes, 64):
        lengths.append(sum(length for *_, length in sequence))
        covered.update((d, i) for d, start, length in sequence for i in range(start, start + length))
    assert set(covered.values()) == {1} and len(covered) == sum(sizes)
    assert all(n == 64 or n.bit_count() == 1 for n in lengths)


def test_packed_documents_can_be_put_together(docs, no_docs):
    path = tokenizer_file("word_bpe_49k.json")
    found = packing.pack_documents(docs, path, end_id=1).orderBy("doc_id", "start").collect()
    for doc_id, text in enumerate(TEXTS):
        own = [r for r in found if r.doc_id == doc_id]
        ids, _ = PieceEncoder(path).encode([text or ""])
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*ids.tolist(), 1]
    assert packing.pack_documents(no_docs, path, end_id=1).count() == 0


def test_bpe_equals_tiktoken(docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    whole = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    for row in bpe.encode_and_decode(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_bpe_equals_tiktoken_on_random_and_very_long_words(spark):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    whole = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    letters = random.Random(3)
    # Made up for the test: short texts with runs of space, repeated ones among them, and one word of many letters.
    texts = ["".join(letters.choices("  \n\t\x1c\xa0'sthe12.é́", k=20)) for _ in range(2000)] * 2
    texts.append("".join(letters.choices(["the", "ing", "x", "é", "st"], k=8000)))
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(4)
    for row in bpe.encode_and_decode(docs, path).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(texts[row.doc_id])
        assert row.decoded.decode() == texts[row.doc_id]


def test_near_duplicates_equal_brute_force(spark, no_docs):
    texts = list(TEXTS)
    for i in range(60):
        words = sentence(i % 7 + 50, 30 + 9 * (i % 7)).split()
        for k in range(i % 5):
            words[(7 * k + i) % len(words)] = f"new{i}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Odd keys: null ones, and one that three rows share.
    rows = [(None, sentence(70, 30)), (None, sentence(71, 30)), (5, sentence(72, 30)), (5, sentence(72, 30)), (5, sentence(73, 30)), (4, sentence(72, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([rows[0], rows[1], rows[4], rows[5]], key=str)


def test_personal_data_equals_plain_patterns(spark, no_docs):
    # Made up for the test: reserved example addresses and a well-known test card number.
    texts = ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8 1.2.3.999", "+1 (2) 345-67 89. 4111 1111 1111 1111", None, ""]
    letters = random.Random(3)
    texts += ["".join(letters.choices("a1.@+- ()2é_%3", k=80)) for _ in range(300)]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return {
            "email": True, "ip": kind != "ip" or all(int(x) < 256 for x in match.split(".")),
            "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15,
        }[kind]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.find_personal_data(docs).select("doc_id", pii.listed(*pii.KINDS).alias("spans")).collect():
        text = texts[row.doc_id] or ""
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in plain.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert row.spans == ",".join(spans)
    assert pii.mask_personal_data(spark, docs, "").where("doc_id = 0").first().text == "[email][email]"
    assert pii.find_personal_data(no_docs).count() == 0


def test_context_patterns_find_unseen_identifiers(spark):
    # Made-up phone numbers; the last lacks the sign that the known format asks for.
    seeds = [(i, f"please call +4930{1234567 + i} today") for i in range(40)]
    # Plain numbers in other contexts are no identifiers.
    plain = [(100 + i, f"built {2024000 + i} today") for i in range(5)]
    docs = spark.createDataFrame([*seeds, (99, "please call +49~301234999 today"), *plain], "doc_id long, text string")
    found = {r.doc_id: [tuple(span) for span in r.other] for r in pii.find_personal_data(docs).collect()}
    assert found.pop(99) == [(12, 25)]
    assert not any(found.values())


def test_base_scores_equal_counts(docs, no_docs):
    counts = suffix_tree.count_words(docs).cache()
    tree = suffix_tree.fit_suffix_tree(docs, counts)
    tokens = [suffix_tree.words_of((t or "").encode()) for t in TEXTS]
    c = Counter(w for own in tokens for w in own)
    total = sum(c.values())
    for row in suffix_tree.score_documents(docs, tree, counts).collect():
        want = sum(math.log10((c[w] + 0.5) / (total + 0.5 * (len(c) + 1))) for w in tokens[row.doc_id])
        assert row.base_score == pytest.approx(want) and row.n_known == row.n_tokens == len(tokens[row.doc_id])
        assert row.node == "clash" and row.score < 0
    assert suffix_tree.score_documents(no_docs, tree, counts).count() == 0


def test_contexts_are_kept_in_a_large_corpus(spark, monkeypatch):
    # The pair is rare among six million tokens, and still tells what follows.
    known = spark.range(600).selectExpr("id AS doc_id", "repeat('the river walks under a quiet stone lamp ', 1250) AS text")
    pair = spark.createDataFrame([(1000 + i, "zanzibar quokka") for i in range(2)], "doc_id long, text string")
    docs = known.union(pair)
    scores = []
    for common in (suffix_tree.COMMON, 3):
        # With few sequences in memory, the others are joined: the scores stay the same.
        monkeypatch.setattr(suffix_tree, "COMMON", common)
        counts = suffix_tree.count_words(docs).cache()
        row = suffix_tree.score_documents(pair.limit(1), suffix_tree.fit_suffix_tree(docs, counts), counts).first()
        assert row.n_known == row.n_tokens == 3
        scores.append((row.base_score, row.score))
    assert scores[0] == pytest.approx(scores[1])
    assert scores[0][1] > scores[0][0] + 5


def test_suffix_tree_leaves_only_its_own_table(spark, docs):
    shared = Path(shared_dir(spark).removeprefix("file:"), "tablewise")
    tree = suffix_tree.fit_suffix_tree(docs, suffix_tree.count_words(docs).cache())
    steps = "word_sequences", "word_suffixes", "word_chances", "word_contexts", "word_scores"
    assert [path for step in steps for path in (shared / step).glob("*")] == []
    assert tree.values.count() > 0


def test_neighbours_match_brute_force(spark):
    random_numbers = np.random.default_rng(2)
    points = np.vstack([random_numbers.normal(size=(1500, 8)), np.ones((40, 8))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [1.0]), (9005, [None] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = ann.nearest(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 9000")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        gaps = np.sqrt(((points - points[query]) ** 2).sum(1))
        gaps[query] = np.inf
        hits += len(set(np.argsort(gaps, kind="stable")[:10]) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 31 and hits >= 0.9 * 310
    assert ann.nearest(vectors.limit(0), vectors).count() == 0


def test_neighbours_are_found_among_many_lists(spark, monkeypatch):
    # Short lists stand for a large table: random directions have their neighbours in far more than the closest lists.
    monkeypatch.setattr(ann, "LIST_SIZE", 10)
    points = np.random.default_rng(4).normal(size=(12000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = ann.nearest(vectors, vectors.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        near = np.argsort(-points @ points[query], kind="stable")[1:11]
        hits += len(set(near) & set(own["vec_id"]))
    assert hits >= 0.9 * 1200


def test_fingerprints_survive_edits(docs):
    known = np.zeros(0, np.uint64)
    text = " ".join(f"word{i}" for i in range(400)).encode()
    edited = text[: len(text) * 4 // 5] + b" and another end"
    other = " ".join(f"term{i}" for i in range(400)).encode()
    own = imatch.fingerprint(text, known)
    assert imatch.likeness(own, own) == 1 and imatch.fingerprint(b" ", known) == ""
    assert imatch.likeness(own, imatch.fingerprint(edited, known)) > 0.4 > 0.1 > imatch.likeness(own, imatch.fingerprint(other, known))
    rows = {r.doc_id: r for r in imatch.edit_robustness(docs, known).collect()}
    for doc_id, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[doc_id - 1] or ""
        cut = len(text) // 3
        assert rows[doc_id].edited_sha256 == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert rows[0].fingerprint == rows[1].fingerprint


def test_fingerprints_compare_texts_of_half_the_terms():
    short, long = (imatch.fingerprint(" ".join(f"word{i}" for i in range(n)).encode(), np.zeros(0, np.uint64)) for n in (127, 256))
    assert imatch.likeness(short, long) > 0.2


def test_classifiers_learn_held_out_rows(spark):
    # Made-up texts: two languages of invented words, and one invented insult.
    rows = [(i, sentence(i, 30) if i % 2 else sentence(i, 30).translate(str.maketrans("aeou", "öüäé")), "en" if i % 2 else "de") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = language.identify_language(docs, language.fit_languages(docs.where("doc_id < 150"))).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)
    texts = [(i, sentence(i, 40) + (". you utter snorfle" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*texts, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((found[i].score >= 0.5) == (i % 4 == 0) for i in range(400)) and found[900].score == 0
    assert "snorfle" in "".join(found[396].offending)
    assert toxicity.fit_toxicity(docs, labels.limit(0)) is None


def test_documents_stay_if_none_has_a_language(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.keep_identified(spark, docs, "").collect()] == [(1, "some words", None)]


def test_folds_are_checksums(docs):
    from tablewise.llm.common import fold

    assert [r[0] for r in docs.orderBy("doc_id").select(fold("doc_id", 5)).collect()] == [zlib.crc32(str(i).encode()) % 5 for i in range(len(TEXTS))]
