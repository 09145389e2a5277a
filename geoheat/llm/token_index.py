"""A corpus as token ids in compressed shard files that can be searched in place.

Each shard holds the ids of a run of documents as a wavelet matrix (Claude, Navarro
and Ordóñez, 2015): one bit-plane per bit of an id, highest first, where each next
plane lists the ids with a 0 in this plane before those with a 1.  With the count of
ones before each block of bits, a shard gives back any token, counts a token in any
range, and finds its occurrences without being expanded.

An index is a folder of Parquet files with one shard, in one row, per file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.llm.tokens import WordEncoder, slices

BLOCK = 512
SHARD_TOKENS = 4_000_000
SHARD_SCHEMA = (
    "part int, seq int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "planes array<binary>, zeros array<long>, ones_before array<binary>"
)
DOCUMENT_SCHEMA = "part int, seq int, doc_id long, at long, n_tokens long, ids_crc32 long"


class WaveletMatrix:
    """A sequence of ids as bit-planes with rank and select."""

    def __init__(self, length: int, planes: list, zeros: list[int], ones_before: list):
        self.length, self.zeros = length, [int(z) for z in zeros]
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ones_before = [np.frombuffer(r, np.uint32).astype(np.int64) for r in ones_before]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """The matrix of a sequence of unsigned ids."""
        planes, zeros, before = [], [], []
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            on = (ids >> bit & 1).astype(bool)
            packed = np.zeros((len(ids) // BLOCK + 1) * BLOCK // 8, np.uint8)
            packed[: (len(ids) + 7) // 8] = np.packbits(on)
            ones = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1)
            planes.append(packed.tobytes())
            before.append((np.cumsum(ones) - ones).astype(np.uint32).tobytes())
            zeros.append(int(len(ids) - ones.sum()))
            ids = np.concatenate([ids[~on], ids[on]])
        return cls(len(ids), planes, zeros, before)

    def _ones(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position (rank)."""
        block, bits = np.divmod(at, BLOCK)
        rows = self.planes[plane].reshape(-1, BLOCK // 8)[block]
        inside = np.arange(BLOCK) < bits[:, None]
        return self.ones_before[plane][block] + (np.unpackbits(rows, axis=1) & inside).sum(1, dtype=np.int64)

    def _place(self, plane: int, nth: np.ndarray, one: int) -> np.ndarray:
        """Position of the nth one or zero of a plane, counted from 0 (select)."""
        before = self.ones_before[plane]
        if not one:
            before = np.arange(len(before)) * BLOCK - before
        block = np.searchsorted(before, nth, "right") - 1
        bits = np.unpackbits(self.planes[plane].reshape(-1, BLOCK // 8)[block], axis=1) == one
        return block * BLOCK + (np.cumsum(bits, 1) > (nth - before[block])[:, None]).argmax(1)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at these positions."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for plane, zeros in enumerate(self.zeros):
            on = self.planes[plane][at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
            ones = self._ones(plane, at)
            at, ids = np.where(on, zeros + ones, at - ones), ids << 1 | on
        return ids

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        at = np.array([start, end])
        if token >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones(plane, at)
            at = zeros + ones if token >> (len(self.zeros) - 1 - plane) & 1 else at - ones
        return int(at[0]), int(at[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs from ``start`` up to, not including, ``end``."""
        first, last = self._range(token, start, self.length if end is None else end)
        return last - first

    def find(self, token: int) -> np.ndarray:
        """Positions of all occurrences of a token, ascending."""
        at = np.arange(*self._range(token, 0, self.length))
        for plane in reversed(range(len(self.zeros))):
            one = token >> (len(self.zeros) - 1 - plane) & 1
            at = self._place(plane, at - self.zeros[plane] * one, one)
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.length, np.uint32)
        for bit, (plane, zeros) in enumerate(
            zip(reversed(self.planes), reversed(self.zeros), strict=True)
        ):
            on = np.unpackbits(plane, count=self.length).astype(bool)
            whole = np.empty_like(ids)
            whole[~on], whole[on] = ids[:zeros], ids[zeros:] | np.uint32(1 << bit)
            ids = whole
        return ids


def _shards(batches: Iterator, tokenizer: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    encoder, part, seq = WordEncoder.of(tokenizer), TaskContext.get().partitionId(), 0
    docs: list[np.ndarray] = []
    lengths: list[np.ndarray] = []
    ids: list[np.ndarray] = []

    def shard() -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.concatenate(ids))
        row = {
            "part": part, "seq": seq, "n_tokens": matrix.length,
            "doc_ids": np.concatenate(docs), "doc_tokens": np.concatenate(lengths),
            "planes": [p.tobytes() for p in matrix.planes], "zeros": matrix.zeros,
            "ones_before": [r.astype(np.uint32).tobytes() for r in matrix.ones_before],
        }
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        types += [pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.binary())]
        columns = [pa.array([v], t) for v, t in zip(row.values(), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=list(row))

    for batch in batches:
        for start, end in slices(batch.column(1)):
            found, n = encoder.encode(batch.column(1).slice(start, end - start))
            ids.append(np.insert(found, np.cumsum(n), end_id).astype(np.uint32))
            lengths.append(n + 1)
            docs.append(np.array(batch.column(0).slice(start, end - start).to_pylist(), object))
            if sum(map(len, ids)) >= size:
                yield shard()
                docs, lengths, ids, seq = [], [], [], seq + 1
    if ids:
        yield shard()


def write_index(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Write the ids of all texts in ascending ``doc_id`` order as shard files; return the index.

    ``end_id`` follows each document.  A null text is empty; rows with a null
    ``doc_id`` come first; repeated ids are ordered by a hash of their text.
    Other columns are ignored.  An empty table gives an index without shards.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    shards = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(lambda batches: _shards(batches, tokenizer, end_id, shard_tokens), SHARD_SCHEMA)
    )
    shards.write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)
    return read_index(documents.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The shards of an index."""
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def _matrices(batches: Iterator) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()}
            yield row, WaveletMatrix(row["n_tokens"], row["planes"], row["zeros"], row["ones_before"])


def _documents(batches: Iterator) -> Iterator[pa.RecordBatch]:
    for row, matrix in _matrices(batches):
        ids, n = matrix.decode().astype("<u4"), np.array(row["doc_tokens"], np.int64)
        ends = np.cumsum(n)
        sums = [zlib.crc32(ids[e - k : e]) for e, k in zip(ends.tolist(), n.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(n), row["part"], np.int32)),
                pa.array(np.full(len(n), row["seq"], np.int32)),
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(ends - n),
                pa.array(n),
                pa.array(sums, pa.int64()),
            ],
            names=["part", "seq", "doc_id", "at", "n_tokens", "ids_crc32"],
        )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Each document as read back from the shards: where it starts, its length and checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian 32-bit integers.
    """
    order = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    # One narrow row per shard of millions of tokens, so one task can number them.
    starts = index.select(
        "part", "seq", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before")
    )
    found = index.mapInArrow(_documents, DOCUMENT_SCHEMA).join(starts, ["part", "seq"])
    return found.select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_occurrences(index: DataFrame, tokens: list[int]) -> DataFrame:
    """Every occurrence of the given tokens: (token, doc_id, position in the document)."""

    def find(batches: Iterator) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            ends = np.cumsum(row["doc_tokens"])
            ids = np.array(row["doc_ids"], object)
            for token in tokens:
                at = matrix.find(token)
                doc = np.searchsorted(ends, at, "right")
                starts = ends[doc] - np.array(row["doc_tokens"])[doc]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(at), token)),
                        pa.array(ids[doc], pa.int64()),
                        pa.array(at - starts),
                    ],
                    names=["token", "doc_id", "position"],
                )

    return index.mapInArrow(find, "token long, doc_id long, position long")
