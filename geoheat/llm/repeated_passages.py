"""Remove passages that stand more than once in a corpus, by prefix-free parsing.

Rolling hashes choose anchors in the text by its content alone: the anchor of a
400-byte string is its least hash near its start (Boucher and others, 2019, parse at such
triggers; Schleimer and others, 2003, choose them as minima so that none is far).  All
strings with one anchor form a phrase with its context.  Equal strings have equal
anchors and an equal core, the part that all strings of the anchor share, so the corpus
falls into groups by core:

* a core that stands once holds no repeat;
* where all phrases of a core are the same, every string in them repeats;
* the others, which are the ends of repeats, are compared string by string, each
  different phrase once however often it stands in the corpus.

Strings are compared by 64-bit fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.session import checkpointed

LENGTH = 400
#: Starts among which an anchor is chosen.
REACH = 128
#: Bytes hashed at a time.
PIECE = 1_000_000
_GRAM = 8
_BASE = 0x5851F42D4C957F2D
_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0x9E3779B97F4A7C15)
    return x ^ (x >> _U(29))


class Hashes:
    """Rolling hashes of a run of bytes, and fingerprints of any part of it."""

    def __init__(self, data: np.ndarray):
        n, padded = len(data), np.concatenate([data, np.zeros(_GRAM, np.uint8)])
        self.grams = np.zeros(n, _U)
        for k in range(_GRAM):
            self.grams |= padded[k : k + n].astype(_U) << _U(8 * k)
        self.grams = _mixed(self.grams)
        power = np.full(n + 1, _BASE, _U)
        power[0] = 1
        self.back = np.full(n + 1, pow(_BASE, -1, 1 << 64), _U)
        self.back[0] = 1
        self.back = np.multiply.accumulate(self.back)
        power = np.multiply.accumulate(power)
        self.sums = np.concatenate([[_U(0)], np.cumsum(self.grams * power[:n])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the parts from ``start`` up to ``end``."""
        return _mixed((self.sums[end - _GRAM + 1] - self.sums[start]) * self.back[start])


def anchors(grams: np.ndarray, reach: int) -> np.ndarray:
    """For each position, the last place of the least hash among the ``reach`` from it on."""
    n = len(grams)
    low = _U((1 << n.bit_length()) - 1)
    keys = np.full((n // reach + 2) * reach, ~_U(0))
    keys[:n] = (grams & ~low) | (low - np.arange(n, dtype=_U))
    blocks = keys.reshape(-1, reach)
    upto = np.minimum.accumulate(blocks, 1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return (low - (np.minimum(onward[:n], upto[reach - 1 : reach - 1 + n]) & low)).astype(np.int64)


def phrases(data: np.ndarray, ends: np.ndarray, length: int, reach: int) -> dict[str, np.ndarray]:
    """Runs of strings with one anchor in texts that end at ``ends``: first and last start, hashes."""
    hashes, starts = Hashes(data), np.concatenate([[0], ends[:-1]])
    whole = ends - starts >= length
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, starts[whole], 1)
    np.add.at(inside, ends[whole] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    if not len(at):
        return {k: np.zeros(0, np.int64) for k in ("first", "last", "core", "phrase")}
    anchor = anchors(hashes.grams, reach)[at]
    text = np.searchsorted(ends, at, "right")
    new = np.r_[True, (np.diff(anchor) != 0) | (np.diff(text) != 0)]
    first, last = at[new], at[np.r_[new[1:], True]]
    anchor = anchor[new]
    shape = (anchor - first).astype(_U) | (last - first).astype(_U) << _U(32)
    return {
        "first": first, "last": last,
        "core": hashes.of(anchor, anchor + length - reach + 1).view(np.int64),
        "phrase": _mixed(hashes.of(first, last + length) + shape).view(np.int64),
    }


def _pieces(keys: list[int], texts: list[str | None], length: int) -> Iterator[tuple[list, list, list]]:
    """Texts as bytes, together up to PIECE; a longer one in pieces that no string falls between."""
    own, offsets, parts, size = [], [], [], 0
    for key, text in zip(keys, texts, strict=True):
        data = (text or "").encode()
        for start in range(0, max(1, len(data) - length + 1), PIECE):
            part = data[start : start + PIECE + length - 1]
            if parts and size + len(part) > PIECE:
                yield own, offsets, parts
                own, offsets, parts, size = [], [], [], 0
            own, offsets, parts, size = [*own, key], [*offsets, start], [*parts, part], size + len(part)
    if parts:
        yield own, offsets, parts


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))


def _cover(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed, and what is left without the given byte ranges."""
    if not len(starts):
        return 0, 0, data
    order = np.argsort(starts)
    starts, upto = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > upto[:-1]]
    starts, upto = starts[new].tolist(), upto[np.r_[new[1:], True]].tolist()
    kept = b"".join(data[a:b] for a, b in zip([0, *upto], [*starts, len(data)], strict=True))
    return len(data) - len(kept), len(starts), kept


def repeated_runs(documents: DataFrame, length: int = LENGTH, reach: int = REACH) -> DataFrame:
    """(key, firsts, lasts): runs of starts of repeated strings, by document key.

    ``documents`` has ``key`` and ``text``.  The strings that start from a first to its last
    cover only repeated text; not every start between them need repeat.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, offsets, parts in _pieces(batch.column(0).to_pylist(), batch.column(1).to_pylist(), length):
                ends = np.cumsum(list(map(len, parts)))
                found = phrases(np.frombuffer(b"".join(parts), np.uint8), ends, length, reach)
                part = np.searchsorted(ends, found["first"], "right")
                shift = (np.array(offsets) - np.r_[0, ends[:-1]])[part]
                places = {k: found[k] + shift for k in ("first", "last")}
                yield _batch({"key": np.array(keys)[part], **found, **places})

    schema = "key long, first long, last long, core long, phrase long"
    parsed = checkpointed(documents.select("key", "text").mapInArrow(parse, schema), "phrases")
    cores = (
        parsed.groupBy("core")
        .agg(F.count("*").alias("n"), (F.min("phrase") != F.max("phrase")).alias("mixed"))
        .where("n > 1")
        .drop("n")
    )
    cores = checkpointed(cores, "cores")  # so that a join can split a core that very many phrases have
    repeated = checkpointed(parsed.join(cores, "core").drop("core"), "repeated-cores")

    place = F.struct("key", "first", "last")
    different = repeated.where("mixed").groupBy("phrase").agg(F.min(place).alias("at"), F.count("*").alias("n"))
    wanted = different.groupBy("at.key").agg(F.collect_list(F.struct("phrase", "at.first", "at.last", "n")).alias("own"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, own in zip(batch.column(0), batch.column(1), strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                for x in own.as_py():
                    part = Hashes(data[x["first"] : x["last"] + length])
                    at = np.arange(x["last"] - x["first"] + 1)
                    yield _batch({
                        "phrase": np.full(len(at), x["phrase"]), "n": np.full(len(at), x["n"]),
                        "at": at, "string": part.of(at, at + length).view(np.int64),
                    })

    found = documents.join(wanted, "key").select("text", "own").mapInArrow(
        strings, "phrase long, n long, at long, string long"
    )
    found = checkpointed(found, "strings-at-ends")
    again = found.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    # Starts of one phrase are closer than a string is long, so the first and last tell the cover.
    at_ends = found.join(again, "string").groupBy("phrase").agg(F.min("at").alias("from"), F.max("at").alias("to"))
    at_ends = checkpointed(at_ends, "repeats-at-ends")
    inner = repeated.where("not mixed").select("key", "first", "last")
    ends = repeated.where("mixed").join(at_ends, "phrase").select(
        "key", (F.col("first") + F.col("to")).alias("last"), (F.col("first") + F.col("from")).alias("first")
    )
    run = F.collect_list(F.struct("first", "last"))
    runs = inner.unionByName(ends).groupBy("key").agg(run.alias("runs"))
    return runs.select("key", F.col("runs.first").alias("firsts"), F.col("runs.last").alias("lasts"))


def without_repeated_passages(documents: DataFrame, length: int = LENGTH, reach: int = REACH) -> DataFrame:
    """One row per document without the bytes that a repeated string of ``length`` covers.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept (bytes) and
    kept_sha256.  A string repeats if it starts anywhere else too, in the same document
    included; rows that are copies of each other repeat each other whole.  A null text is
    empty.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    rows = keyed.join(repeated_runs(keyed, length, reach), "key", "left").select("doc_id", "text", "firsts", "lasts")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                data, firsts, lasts = (batch.column(i)[row] for i in (1, 2, 3))
                data = data.as_py().encode()
                firsts, lasts = (np.asarray(x.values if x.is_valid else [], np.int64) for x in (firsts, lasts))
                removed, spans, kept = _cover(data, firsts, lasts + length)
                out.append((len(data), removed, spans, kept, hashlib.sha256(kept).hexdigest()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return rows.mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
