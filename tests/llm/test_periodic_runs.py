"""Periodic runs equal those found by trying every period."""

import random

import numpy as np

from geoheat.llm.periodic_runs import periodic_runs, periodic_stretches


def every_period(words, least):
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            run = words[start:end]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(least, 2 * period) and not smaller:
                yield start, len(run), period
            start = end - period + 1


def test_equals_trying_every_period():
    rng = random.Random(2)
    for _ in range(4000):
        words = rng.choices(range(rng.choice([1, 2, 3, 6])), k=rng.randrange(90))
        if words:  # made up: repeats itself from somewhere on, once disturbed
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
            words[rng.randrange(len(words))] = 0
        least = rng.choice([2, 5, 12])
        symbols = np.unique(np.array(words, np.int64), return_inverse=True)[1]
        assert periodic_stretches(symbols, least) == sorted(every_period(words, least), key=lambda r: (r[0], r[2]))


def test_documents(spark):
    loop = "\n".join(["one two\tthree"] * 5)
    rows = [
        (1, f"start {loop} end {loop} ", 0), (2, None, 0), (3, " \n", 0), (4, "one two three", 0), (None, loop, 0), (1, loop, 0),
        (6, "a " * 100_000, 0), (7, "one\u00a0two " * 11, 0),
    ]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(1)).collect()
    found = {(r.doc_id, r.n_words): ([tuple(run) for run in r.runs], r.collapsed) for r in found}
    assert found == {
        (1, 32): ([(1, 15, 3), (17, 15, 3)], "start one two three end one two three"),
        (2, 0): ([], ""), (3, 0): ([], ""), (4, 3): ([], "one two three"),
        (None, 15): ([(0, 15, 3)], "one two three"), (1, 15): ([(0, 15, 3)], "one two three"),
        (6, 100_000): ([(0, 100_000, 1)], "a"), (7, 11): ([], " ".join(["one\u00a0two"] * 11)),
    }
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
