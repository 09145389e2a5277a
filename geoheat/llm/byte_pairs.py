"""Byte-pair encoding of many words at once by an index of pair occurrences, and decoding.

All new words of a partition stand in one list of symbols.  An index maps each pair that a
merge rule joins to all its places there.  The rules are applied in the order of their
ranks, each at all its places, and the pairs that a merge creates enter the index.  Words
met before are looked up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from geoheat.llm.tokens import slices

#: The split pattern of byte-level tokenizers, as their libraries document it.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words after which a Python worker's memory starts anew, with those used since the last time.
REMEMBERED = 300_000
#: Words longer than this are encoded but not remembered.
REMEMBERED_LENGTH = 64
#: Characters of new words that are merged at a time, about.
MERGED_AT_A_TIME = 250_000
#: Bytes of text that are encoded at a time, about.
TEXT_AT_A_TIME = 3_000_000
_END, _GONE = -1, -2
# No word continues over a space before a visible character.
_RUNS = re.compile(r"(?= \S)")
# Scripts whose letters and digits are settled; of others, libraries know different Unicode versions.
_UNSETTLED = re.compile("[^\0-ԯ֐-࡟ऀ-௿Ḁ-⁯₠-₿℀-⟿　-鿯가-힣＀-￯]")


def byte_letters() -> str:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the others take those from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(other)) for b in range(256))


class PairEncoder:
    """Encodes and decodes with a byte-level vocabulary file of the ``tokenizers`` library."""

    _shared: dict[str, PairEncoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, letters = content["model"]["vocab"], byte_letters()
        self.of_byte = [vocabulary[c] for c in letters]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        pairs = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(pairs)}
        self.pairs = pairs
        byte = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items()}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        longest = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.specials = re.compile(f"({'|'.join(longest)})") if longest else None
        self.library = Tokenizer.from_file(path).pre_tokenizer
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> PairEncoder:
        """The encoder of this Python worker, which outlives a task."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def words(self, run: str) -> list[str]:
        """The parts of a run of text that no merge joins."""
        if run and run.isascii():
            if run[1:].isalpha():
                return [run] if run[0] == " " or run[0].isalpha() else PATTERN.findall(run)
            if run[-1] in ".,;:!?\n" and run[1:-1].isalpha() and (run[0] == " " or run[0].isalpha()):
                return [run[:-1], run[-1]]
        if _UNSETTLED.search(run):
            return [run[a:b] for _, (a, b) in self.library.pre_tokenize_str(run)]
        return PATTERN.findall(run)

    def merge(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        of_byte, ranks, pairs = self.of_byte, self.ranks, self.pairs
        symbols, ends = [_END], []
        for word in words:
            symbols += map(of_byte.__getitem__, word.encode())
            symbols.append(_END)
            ends.append(len(symbols))
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        places: dict[int, list[int]] = {}
        for at, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
            if pair in ranks:
                places.setdefault(ranks[pair], []).append(at)
        active = list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, joined = pairs[rank]
            for at in sorted(places.pop(rank)):
                gone = after[at]
                if symbols[at] != left or symbols[gone] != right:
                    continue  # another merge took one of the two
                symbols[at], symbols[gone] = joined, _GONE
                after[at] = after[gone]
                before[after[at]] = at
                for first in (before[at], at):
                    new = ranks.get((symbols[first], symbols[after[first]]))
                    if new is not None:
                        if new not in places:
                            places[new] = []
                            heappush(active, new)
                        places[new].append(first)
        ids = np.array(symbols, np.int64)
        kept = ids >= 0
        upto = 4 * np.concatenate([[0], np.cumsum(kept)])
        data, bounds = ids[kept].astype("<u4").tobytes(), upto[[1, *ends]].tolist()
        return {word: data[a:b] for word, a, b in zip(words, bounds, bounds[1:], strict=False)}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null has none."""
        parts = [self.specials.split(text or "") if self.specials else [text or ""] for text in texts]
        runs = [[_RUNS.split(part) if i % 2 == 0 else part for i, part in enumerate(own)] for own in parts]
        words = {run: self.words(run) for run in {run for own in runs for part in own[::2] for run in part}}
        known, older = self.known, self.older
        new, some, size = {word for own in words.values() for word in own}.difference(known), [], 0
        for word in new:
            if word in older:
                known[word] = older[word]
                continue
            some.append(word)
            size += len(word)
            if size >= MERGED_AT_A_TIME:
                known.update(self.merge(some))
                some, size = [], 0
        known.update(self.merge(some))
        ids = {run: b"".join(map(known.__getitem__, own)) for run, own in words.items()}
        coded = [
            b"".join(
                b"".join(map(ids.__getitem__, part)) if i % 2 == 0 else self.special[part].to_bytes(4, "little")
                for i, part in enumerate(own)
            )
            for own in runs
        ]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        if len(known) > REMEMBERED:
            self.known, self.older = {}, known
        return coded

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def encoded_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens and ids of each text, as ``tokenizer`` encodes it without adding special tokens.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``tokenizer`` is the path of a
    byte-level vocabulary file that all machines have.  A special token that stands in a text
    gets its own id.  Null and empty texts have no ids.  Rows without an id, or that share
    one, are encoded like others, and other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder.of(tokenizer)
        for batch in batches:
            for start, end in slices(batch.column(1), TEXT_AT_A_TIME):
                ids = encoder.encode(batch.column(1)[start:end].to_pylist())
                n = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], n, pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"]
                )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decoded_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The encoded documents with the ``text`` that their ids stand for, special tokens included."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder.of(tokenizer)
        for batch in batches:
            for start, end in slices(batch.column(2), TEXT_AT_A_TIME):
                part = batch.slice(start, end - start)
                texts = [encoder.decode(x) for x in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    schema = "doc_id long, n_tokens long, ids binary, text string"
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, schema)
