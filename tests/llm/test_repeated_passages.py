"""Removal of repeated passages equals a comparison of every string with every other."""

import hashlib
from collections import Counter

import numpy as np

from geoheat.llm.repeated_passages import without_repeated_passages

LENGTH = 400


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    for d in data:
        hit = np.zeros(len(d), bool)
        for i in range(len(d) - LENGTH + 1):
            if count[d[i : i + LENGTH]] > 1:
                hit[i : i + LENGTH] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~hit])
        spans = int(np.sum(np.diff(np.r_[0, hit.astype(int)]) == 1))
        yield len(d), int(hit.sum()), spans, hashlib.sha256(kept).hexdigest()


def test_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    word = lambda n: "".join(map(chr, rng.choice([97, 98, 99, 32, 233, 0x6771], n)))
    shared, long = word(700), word(3000)
    # Texts made up for the test: shared passages of lengths about the limit, periods, copies.
    texts = [None, "", word(399), long, long, long[:1500] + "X" + long[1501:], "ab" * 900, "a" * 401, "a" * 400]
    texts += [word(int(rng.integers(0, 300))) + shared[a : a + n] + word(200)
              for a, n in [(0, 700), (10, 500), (100, 390), (0, 280), (200, 420), (0, 700), (299, 401)]]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in without_repeated_passages(docs).collect()}
    assert found == dict(enumerate(brute_force(texts)))


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
