"""Find stretches of text that repeat with a fixed period, such as stuck generators write.

The suffixes of a text, as lists of words, are united into classes by decreasing common
prefix, like edges in Kruskal's spanning tree.  Each class keeps its positions in order.
Two positions that become neighbours when they share ``l`` words, and stand no more than
``l`` words apart, begin a stretch whose smallest period is their distance.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geoheat.llm.tokens import slices

#: Words that a stretch has at least.
MIN_WORDS = 12
SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def _next_ranks(rank: np.ndarray, active: np.ndarray, step: int) -> np.ndarray:
    """Ranks by twice as many symbols, from those by ``step``; ``active`` are the tied positions."""
    after = active + step
    second = np.where(after < len(rank), rank[np.minimum(after, len(rank) - 1)], -1)
    order = np.lexsort((second, rank[active]))
    active, second = active[order], second[order]
    first, place = rank[active], np.arange(len(active))
    new_class = np.concatenate([[True], first[1:] != first[:-1]])
    new_rank = new_class | np.concatenate([[True], second[1:] != second[:-1]])
    rank = rank.copy()
    rank[active] += np.maximum.accumulate(place * new_rank) - np.maximum.accumulate(place * new_class)
    return rank


def common_prefixes(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that share ``least`` symbols or more, and how many they share.

    ``symbols`` are numbers from 0 on without gaps.
    """
    size = np.bincount(symbols)
    ranks, step = [(np.cumsum(size) - size)[symbols]], 1
    while True:
        size = np.bincount(ranks[-1], minlength=len(symbols))
        tied = np.flatnonzero(size[ranks[-1]] > 1)
        if step <= least:
            close = tied
        if not len(tied):
            break
        ranks.append(_next_ranks(ranks[-1], tied, step))
        step *= 2
    order = close[np.argsort(ranks[-1][close])]
    left, right = order[:-1].copy(), order[1:].copy()
    shared, end = np.zeros(len(left), np.int64), len(symbols) - 1
    for level in range(len(ranks) - 1, -1, -1):
        inside = (left + shared <= end) & (right + shared <= end)
        a, b = np.minimum(left + shared, end), np.minimum(right + shared, end)
        shared += (inside & (ranks[level][a] == ranks[level][b])) << level
    enough = shared >= least
    return left[enough], right[enough], shared[enough]


def periodic_stretches(symbols: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of each longest stretch of at least two periods and ``min_words``."""
    if not len(symbols):
        return []
    left, right, shared = common_prefixes(symbols, -(-min_words // 2))
    order = np.argsort(-shared, kind="stable")
    edges = zip(shared[order].tolist(), left[order].tolist(), right[order].tolist(), strict=True)
    owner: dict[int, int] = {}  # a position's class, or one that it went into
    places: dict[int, list[int]] = {}

    def find(at: int) -> int:
        root = at
        while owner.setdefault(root, root) != root:
            root = owner[root]
        while owner[at] != root:
            owner[at], at = root, owner[at]
        return root

    found = []
    for length, level in groupby(edges, key=lambda edge: edge[0]):
        met = []
        for _, a, b in level:
            a, b = find(a), find(b)
            large, small = places.pop(a, None) or [a], places.pop(b, None) or [b]
            if len(large) < len(small):
                a, b, large, small = b, a, small, large
            owner[b] = a
            own = set(small)
            if 8 * len(small) > len(large):
                large = sorted(large + small)
            else:
                for at in small:
                    insort(large, at)
            for at in small:
                place = bisect(large, at)
                if place > 1 and large[place - 2] not in own:
                    met.append((large[place - 2], at))
                if place < len(large) and large[place] not in own:
                    met.append((at, large[place]))
            places[a] = large
        for start, other in met:
            period = other - start
            if period > length or period + length < min_words:
                continue
            if start and symbols[start - 1] == symbols[other - 1]:
                continue  # the stretch begins earlier
            own = places[find(start)]
            if own[bisect(own, start)] == other:  # nothing of this level came between them
                found.append((start, period + length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, its periodic ``runs`` and the ``collapsed`` text.

    Words stand between ASCII white space.  A run is a longest stretch of words with a
    smallest period, at least twice as long as that and of ``min_words`` or more; runs may
    overlap.  ``collapsed`` keeps one period of each and joins words by a space.  Null and
    empty texts have no words, no runs and an empty ``collapsed``.  Rows without an id, or
    that share one, are treated alike, and other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                words = [(text or "").encode().split() for text in batch.column(1)[first:last].to_pylist()]
                number, symbols = count(), []
                for own in words:  # texts share no symbols
                    symbols += map(defaultdict(number.__next__).__getitem__, own)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
                runs: list[list[dict]] = [[] for _ in words]
                for start, length, period in periodic_stretches(np.array(symbols, np.int64), min_words):
                    text = int(np.searchsorted(ends, start, "right"))
                    start -= int(ends[text]) - len(words[text])
                    runs[text].append({"start": start, "length": length, "period": period})
                for own, found in zip(words, runs, strict=True):
                    for run in found:
                        low, high = run["start"] + run["period"], run["start"] + run["length"]
                        own[low:high] = [None] * (high - low)
                collapsed = [b" ".join(filter(None, own)).decode() for own in words]
                n_words = np.diff(ends, prepend=0)
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(n_words), pa.array(runs, kind), pa.array(collapsed, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return documents.select("doc_id", "text").mapInArrow(search, SCHEMA)
