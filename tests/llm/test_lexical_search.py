"""Ranked documents equal those of scores counted one by one."""

import math
import re
from collections import Counter

from geoheat.llm import lexical_search as search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def one_by_one(items, documents, k=10):
    texts = [(i, Counter(words(t))) for i, t in documents if i is not None]
    n_docs = sum(1 for _, c in texts if c)
    total = sum(sum(c.values()) for _, c in texts)
    having = Counter(w for _, c in texts for w in c)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(words(text))
    for item, own in asked.items():
        found = []
        for doc, c in texts:
            length = 10 + 90 * sum(c.values()) * n_docs // max(total, 1)
            gains = [
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * length))
                for w in own if w in c
            ]
            if sum(gains) > 0:
                found.append((-sum(gains), doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1))


ITEMS = [
    (1, "The quick brown fox, and the dog"), (2, "Ångström größe K-9 ſ K"), (3, None), (4, "..."), (5, "unheard"),
    (7, "fox"), (7, "Zebra crossing"), (None, "dog"),
]
DOCUMENTS = [
    (1, "the fox"), (2, "The FOX; the.fox-the"), (3, "foxes thefox"), (4, None), (5, ""), (6, "-- !"),
    (7, "ÅNGSTRÖM Ångström größe k 9 K"), (8, "brown dog " * 3000 + "fox"), (9, "the fox"), (9, "the fox"),
    (None, "fox dog"), (11, "zebra\ncrossing\0fox"), *[(100 + i, "quick brown " + "x " * (i % 3)) for i in range(30)],
]


def tables(spark, items=ITEMS, documents=DOCUMENTS):
    return (
        spark.createDataFrame(items, "item_id long, text string"),
        spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, score int").repartition(3),
    )


def test_equals_scores_counted_one_by_one(spark):
    found = search.ranked_documents(*tables(spark))
    assert sorted(map(tuple, found.collect())) == sorted(one_by_one(ITEMS, DOCUMENTS))


def test_same_in_small_parts(spark, monkeypatch):
    # Spark sends module values to its workers only with a function that lives in the test.
    known = search.ItemWords.of([(1, "fox"), (1, "the"), (2, "dog")])
    texts = [t for _, t in DOCUMENTS]
    whole = known.count(texts)
    monkeypatch.setattr(search, "PIECE", 7)
    for a, b in zip(whole, known.count(texts), strict=True):
        assert a.tolist() == b.tolist()
    monkeypatch.setattr(search, "WORDS_AT_A_TIME", 5)
    found = search.ranked_documents(*tables(spark), k=3)
    assert sorted(map(tuple, found.collect())) == sorted(one_by_one(ITEMS, DOCUMENTS, 3))


def test_empty_tables(spark):
    items, documents = tables(spark)
    assert search.ranked_documents(items.limit(0), documents).isEmpty()
    assert search.ranked_documents(items, documents.limit(0)).isEmpty()
