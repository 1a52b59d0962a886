"""Near-duplicate groups of rows whose doc_id is null or repeated."""

from __future__ import annotations

import random

from tablewise.llm import ngram_join

WORDS = [f"word{i}" for i in range(500)]


def test_rows_without_a_doc_id_of_their_own_link_others(spark):
    # Made up for the test: the first and last texts are only alike through the one between them.
    words = random.Random(3).sample(WORDS, 104)
    first, between, last = words, ["new", *words[12:]], ["new", *words[12:85], "x", "y"]
    shingles = lambda own: {tuple(own[i : i + 5]) for i in range(len(own) - 4)}
    alike = lambda a, b: len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert alike(first, between) >= 0.75 and alike(between, last) >= 0.75 > alike(first, last)
    texts = [" ".join(t) for t in (first, between, last)]
    other = " ".join(random.Random(4).sample(WORDS, 60))
    rows = [(2, texts[0]), (None, texts[1]), (1, texts[2]), (7, other), (7, texts[0]), (None, other), (None, None), (None, texts[1]), (9, "")]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(2, 100, 1), (None, 89, 1), (None, 89, 1), (1, 72, 1), (7, 56, 7), (None, 56, 7), (7, 100, 1), (None, 0, None), (9, 0, 9)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_large_groups_of_copies_equal_brute_force(spark):
    # Made up for the test: copies of one text with ever more words replaced, and texts that only share a passage.
    rng = random.Random(8)
    source, passage = rng.choices(WORDS, k=120), rng.choices(WORDS, k=55)
    texts = []
    for i in range(90):
        words = list(source)
        for k in range(i % 7):
            words[rng.randrange(120)] = f"new{i}x{k}"
        texts.append(words)
    texts += [passage + rng.choices(WORDS, k=rng.randint(5, 60)) for _ in range(60)]
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group))


def test_texts_are_looked_up_before_they_are_shuffled(spark):
    docs = spark.range(1000).selectExpr("id * 7 AS place", "string(id) AS text")
    places = spark.createDataFrame([(7,), (700,), (-3,), (7 + ngram_join.LOOKUP_BUCKETS,)], "place long")
    found = ngram_join.rows_at(docs, places)
    assert sorted(map(tuple, found.collect())) == [(7, "1"), (700, "100")]
    # The list of buckets is broadcast whatever its size, so only rows that match it reach the exact join.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") == 1


def test_keys_of_all_turns_find_the_same_meetings(spark, monkeypatch):
    # Made up for the test: near copies of one text.
    words = random.Random(5).sample(WORDS, 90)
    docs = spark.createDataFrame([(" ".join([*words[:i], "new", *words[i:]]),) for i in range(0, 90, 9)], "text string")
    found = []
    for turns in (1, 3):
        monkeypatch.setattr(ngram_join, "KEY_TURNS", turns)
        found.append(sorted(map(tuple, ngram_join._meetings(docs).collect())))
    assert found[0] and found[0] == found[1]
