"""Rank documents for short texts by their shared words, without an index of the documents.

All words of the items go into one Aho-Corasick automaton, each between two spaces so that
only whole words match.  The automaton is broadcast and reads every text twice: first to
count in how many documents each word stands, then to count words within a document and to
score it for all items.  Tasks pass on only the best documents of each item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoheat.llm.tokens import slices

#: Documents returned for each item.
BEST = 10
#: Words of items, counted once per item, that one automaton holds, about; further items take another pass.
WORDS_AT_A_TIME = 500_000
#: Scores held at a time.
SCORES = 4_000_000
#: Bytes of text given to the automaton at a time.
PIECE = 4_000_000
#: What stands between words; letters beyond ASCII are all part of words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FOLDED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_SCHEMA = "item_id long, doc_id long, score long"


@dataclass
class ItemWords:
    """The automaton of some items' words and the items that have each word."""

    automaton: object
    words: list[str]
    items: np.ndarray  # item ids
    owners: np.ndarray  # for all words in order, the places of their items in ``items``
    n_owners: np.ndarray

    @staticmethod
    def of(rows: list[tuple[int, str]]) -> ItemWords:
        from ahocorasick import Automaton

        items = np.unique(np.array([i for i, _ in rows], np.int64))
        words, word = np.unique(np.array([w for _, w in rows], object), return_inverse=True)
        order = np.argsort(word, kind="stable")
        automaton = Automaton()
        for number, w in enumerate(words):
            automaton.add_word(f" {w} ".encode().decode("latin-1"), number)
        automaton.make_automaton()
        owners = np.searchsorted(items, np.array([i for i, _ in rows], np.int64)[order])
        return ItemWords(automaton, words.tolist(), items, owners, np.bincount(word))

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words in each text, and for each text and known word in it: text, word, occurrences."""
        folded = [(text or "").encode().translate(_FOLDED) for text in texts]
        joined = b" " + b" ".join(folded) + b" "
        sizes = np.fromiter(map(len, folded), np.int64, len(folded)) + 1
        starts = 1 + np.cumsum(sizes) - sizes
        blank = np.frombuffer(joined, np.uint8) == 32
        begins = 1 + np.flatnonzero(blank[:-1] & ~blank[1:])
        n_words = np.diff(np.searchsorted(begins, np.append(starts, len(joined))))
        keys, at = [], 0
        while at < len(joined) - 1:  # pieces share the space between them
            end = joined.find(b" ", min(at + PIECE, len(joined) - 1))
            found = self.automaton.iter(joined[at : end + 1].decode("latin-1"))
            found = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2)
            text = np.searchsorted(starts, at + found[:, 0] - 1, "right") - 1
            keys.append(text * len(self.words) + found[:, 1])
            at = end
        keys, times = np.unique(np.concatenate(keys), return_counts=True)
        return n_words, *np.divmod(keys, len(self.words)), times


def _best(items: np.ndarray, docs: np.ndarray, scores: np.ndarray, k: int) -> list[np.ndarray]:
    """The k highest scores of each item, equal ones by document."""
    order = np.lexsort((docs, -scores, items))
    items = items[order]
    place = np.arange(len(items)) - np.searchsorted(items, items)
    order = order[place < k]
    return [items[place < k], docs[order], scores[order]]


def _item_words(items: DataFrame) -> DataFrame:
    lower = F.translate("text", _CAPITALS, _CAPITALS.lower())
    words = items.where("item_id is not null").select("item_id", F.explode(F.split(lower, _BETWEEN)).alias("word"))
    return words.where("word != ''").distinct()


def _ranked(known: ItemWords, documents: DataFrame, k: int) -> DataFrame:
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(known)
    n_known = len(known.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In how many documents each word stands; then documents with words, and words in all.
        totals = np.zeros(n_known + 2, np.int64)
        for batch in batches:
            for start, end in slices(batch.column(1)):
                n_words, _, word, _ = shared.value.count(batch.column(1)[start:end].to_pylist())
                totals[:-2] += np.bincount(word, minlength=n_known)
                totals[-2:] += [np.count_nonzero(n_words), n_words.sum()]
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], names=["place", "n"])

    sums = documents.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n"))
    totals = np.zeros(n_known + 2, np.int64)
    for place, n in sums.collect():  # one row per known word
        totals[place] = n
    n_docs, all_words = map(int, totals[-2:])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in totals[:-2].tolist()])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        first, n_items = np.cumsum(own.n_owners) - own.n_owners, len(own.items)
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for start, end in slices(batch.column(1)):
                ids = batch.column(0)[start:end].to_numpy(zero_copy_only=False)
                n_words, text, word, times = own.count(batch.column(1)[start:end].to_pylist())
                length = 100 - 90 + 90 * n_words * n_docs // max(all_words, 1)
                gain = weights[word] * (1_000_000_000 * times // (1000 * times + 8 * length[text]))
                some = max(1, SCORES // n_items)
                for low in range(0, end - start, some):
                    high = min(low + some, end - start)
                    a, b = np.searchsorted(text, [low, high])
                    n = own.n_owners[word[a:b]]
                    upto = np.cumsum(n)
                    item = own.owners[np.repeat(first[word[a:b]] - upto + n, n) + np.arange(upto[-1] if len(n) else 0)]
                    # Whole numbers, which doubles add exactly up to 300,000 words an item.
                    cell = np.repeat(text[a:b] - low, n) * n_items + item
                    sums = np.bincount(cell, np.repeat(gain[a:b], n), (high - low) * n_items).reshape(-1, n_items)
                    least = np.partition(sums, -k, axis=0)[-k] if high - low > k else 0
                    doc, item = np.nonzero((sums > 0) & (sums >= least))
                    new = item, ids[low:high][doc], sums[doc, item].astype(np.int64)
                    best = _best(*map(np.concatenate, zip(best, new, strict=True)), k)
        columns = [own.items[best[0]], *best[1:]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return documents.mapInArrow(score, _SCHEMA)


def ranked_documents(items: DataFrame, documents: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank, doc_id, score.

    The score is a whole-number form of BM25: rare words weigh more, repeats add less and
    less, and long documents need more of them.  Only documents that share a word of some
    weight are listed, equal scores by ascending doc_id.

    Words are runs of letters and digits, A-Z in lower case.  Null and empty texts have none.
    Items that share an id are one item with the words of all; documents that share an id
    stay several documents.  Rows without an id are left out, and other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    words = _item_words(items)
    passes = -(-words.count() // WORDS_AT_A_TIME)
    found = spark.createDataFrame([], _SCHEMA)
    for i in range(passes):
        some = words.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        if some:
            found = found.union(_ranked(ItemWords.of([tuple(r) for r in some]), documents, k))
    order = [F.desc("score"), F.asc("doc_id")]
    # In two steps, so that no task gets the documents of all tasks for an item.
    parts = Window.partitionBy("item_id", F.pmod("doc_id", F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return found.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
