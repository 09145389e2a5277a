"""Find licence notices in files with a positional index of the notices' rare words.

A file's licence words are indexed with their places.  Each notice is looked up by the word
of its key phrase that fewest files have; every place where the phrase stands whole proposes
all beginnings for which the notice would span it.  A proposal counts if enough of the
notice, weighted by rarity, stands where it should.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Label, notice and the phrase without which a notice is not recognised.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files", "permission is hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
     "gnu general public license as published by the free software foundation", "gnu general public license"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
]
#: Weighted share of a notice to be found.
SHARE = 0.7
SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)
# Bytes of UTF-8: ASCII digits and lower-case letters, and every other character whole.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def word_rarity(documents: DataFrame, notices: list = NOTICES) -> dict[bytes, float]:
    """Inverse document frequency of each word of the notices over all documents."""
    wanted = {w for _, text, _ in notices for w in _words(text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, found = 0, Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(wanted.intersection(_words(text.as_py())))
                n += 1
        found[b""] = n
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.decode() for w in found]), pa.array(list(found.values()), pa.int64())],
            names=["word", "n"],
        )

    rows = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n"))
    counts = {w.encode(): n for w, n in rows.collect()}  # at most one row per word of the notices
    return {w: math.log((counts.get(b"", 0) + 1) / (counts.get(w, 0) + 1)) + 1e-6 for w in wanted}


class NoticeIndex:
    """The notices with the rarest word of each key phrase, and what matches them in a file."""

    def __init__(self, rarity: dict[bytes, float], notices: list = NOTICES, phrases: dict = PHRASES):
        self.rarity = rarity
        self.phrases = [(_words(p), label) for p, label in phrases.items()]
        self.notices = [(label, _words(text), _words(key)) for label, text, key in notices]
        self.weight = [sum(rarity[w] for w in words) for _, words, _ in self.notices]
        self.rarest = [max(range(len(key)), key=lambda i: rarity[key[i]]) for _, _, key in self.notices]
        # A file without any of these can hold neither a phrase nor a notice.
        self.telling = {k[-1] for k, _ in self.phrases} | {k[0] for _, _, k in self.notices}

    def match(self, words: list[bytes]) -> tuple[list[int], set[str], set[str], float]:
        """Starts of phrases, their labels, the notices' labels, and the best share found."""
        starts, base, labels, best = [], set(), set(), 0.0
        if self.telling.isdisjoint(words):
            return starts, base, labels, best
        places = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.rarity:
                places[word].append(at)
        for phrase, label in self.phrases:
            n = len(phrase)
            found = [at - n + 1 for at in places.get(phrase[-1], ()) if words[max(0, at - n + 1) : at + 1] == phrase]
            if found:
                base.add(label)
                starts += found
        proposed = set()
        for n, (_, notice, key) in enumerate(self.notices):
            for at in places.get(key[self.rarest[n]], ()):
                at -= self.rarest[n]
                if at >= 0 and words[at : at + len(key)] == key:
                    proposed.update((n, start) for start in range(at + len(key) - len(notice), at + 1))
        for n, start in proposed:
            label, notice, _ = self.notices[n]
            here = words[max(0, start) : start + len(notice)]
            lead = max(0, -start)
            score = sum(self.rarity[a] for a, b in zip(notice[lead:], here) if a == b) / self.weight[n]
            if score >= SHARE:
                labels.add(label)
                best = max(best, score)
        return starts, base, labels, min(best, 1.0)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, places of licence phrases, labels and score.

    A null text has no words.  ``base_labels`` are those of the phrases, ``labels`` also those
    of the notices, and ``score`` is the largest share of a recognised notice, 0 without one.
    Repeated rows each give a row; other columns are ignored.
    """
    rarity = word_rarity(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(rarity)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = _words(text.as_py())
                starts, base, labels, score = index.match(words)
                ends = (min(starts), max(starts)) if starts else (None, None)
                names = (",".join(sorted(base)), ",".join(sorted(base | labels)))
                rows.append((len(words), len(starts), *ends, *names, score))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                names=[c.split()[0] for c in SCHEMA.split(", ")],
            )

    return documents.select("doc_id", "text").mapInArrow(scan, SCHEMA)
