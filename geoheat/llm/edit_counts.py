"""Keep token counts of documents current under edits, re-encoding only what edits touch.

Each document keeps a segment tree.  Its leaves are short runs of whole words that a
tokenizer encodes alike wherever they stand; its nodes sum characters and tokens below
them.  An edit is found from the root by its character offset, its leaves and the word on
either side are encoded anew, and the sums above them change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.llm.tokens import WordEncoder, slices

#: Characters after which a leaf ends with the next word.
LEAF_CHARS = 400
#: Characters of the documents whose edits are applied together.
ENCODED_CHARS = 1_000_000
TREE_SCHEMA = "doc_id long, text string, chars array<int>, tokens array<int>"
COUNT_SCHEMA = (
    "n_tokens_before long, n_tokens long, n_chars long, n_encoded_chars long, "
    "n_edits long, n_refused long"
)
# No tokenizer here joins a word to white space that follows it.
_LEAF = re.compile(rf"(?s).{{{LEAF_CHARS}}}\s*\S*|.+")


def leaves(text: str) -> list[str]:
    """The text in runs that end before white space which follows a word."""
    return _LEAF.findall(text)


class SegmentTree:
    """Sums over a list of leaves; node i has the children 2i and 2i + 1."""

    def __init__(self, values: np.ndarray):
        self.size = 1 << max(0, len(values) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size : self.size + len(values)] = values
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(1)
            level //= 2

    def find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if char - before >= self.sums[node, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.size, before

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf and add the difference to every node above it."""
        node = leaf + self.size
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])


def _encoder(path: str):
    encoder = WordEncoder.of(path)
    return lambda texts: encoder.encode(pa.array(texts, pa.string()))[1].tolist()


def touched(tree: SegmentTree, text: str, edits: list[dict]) -> tuple[list[tuple[int, int, int, int, list[str]]], int]:
    """What edits replace: first and last leaf, start and end in the text, and the new leaves; and how many are refused.

    Edits are in offsets of ``text``.  One that lies outside it, or overlaps an earlier one
    in the order of start, end and text, is refused.
    """
    taken, upto, refused = [], 0, 0
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"], e["text"])):
        if upto <= edit["start"] <= edit["end"] <= len(text):
            taken.append(edit)
            upto = edit["end"]
        else:
            refused += 1
    regions: list[list] = []  # first leaf, last leaf, start, end, edits
    for edit in taken:
        first, start = tree.find(max(0, edit["start"] - 1))
        last, before = tree.find(min(edit["end"], max(0, len(text) - 1)))
        end = before + int(tree.sums[last + tree.size, 0])
        if regions and first <= regions[-1][1]:
            old = regions[-1]
            old[1], old[3] = max(old[1], last), max(old[3], end)
            old[4].append(edit)
        else:
            regions.append([first, last, start, end, [edit]])
    found = []
    for first, last, start, end, own in regions:
        parts, done = [], start
        for edit in own:
            parts += [text[done : edit["start"]], edit["text"]]
            done = edit["end"]
        found.append((first, last, start, end, leaves("".join([*parts, text[done:end]]))))  # more leaves if it has grown
    return found, refused


def edited(tree: SegmentTree, text: str, regions: list, tokens: Iterator[int]) -> tuple[str, list[int], list[int], int]:
    """The new text, characters and tokens of its leaves, and the characters encoded.

    ``regions`` are those of :func:`touched` and ``tokens`` the counts of their leaves in
    order.  The tree's sums become those of the new text.
    """
    values = tree.sums[tree.size :].tolist()
    new_text, new_leaves, encoded, at, leaf = [], [], 0, 0, 0
    for first, last, start, end, runs in regions:
        counts = [(len(run), next(tokens)) for run in runs]
        new_text += [text[at:start], *runs]
        new_leaves += values[leaf:first] + counts
        encoded, at, leaf = encoded + sum(map(len, runs)), end, last + 1
        for old in range(first, last + 1):
            tree.put(old, *(np.sum(counts, 0) if old == first and counts else (0, 0)))
    kept = [v for v in new_leaves + values[leaf:] if v[0]]
    return "".join([*new_text, text[at:]]), [c for c, _ in kept], [t for _, t in kept], encoded


def edited_rows(texts: list, chars: list, tokens: list, edits: list, encode) -> Iterator[tuple[tuple, tuple]]:
    """For each document its new text and leaves, and its counts.

    Encoding has a cost per call, so the new leaves of all documents are encoded together.
    """
    trees = [SegmentTree(np.array(leaf, np.int64).T.reshape(-1, 2)) for leaf in zip(chars, tokens, strict=True)]
    found = [touched(t, text or "", own or []) for t, text, own in zip(trees, texts, edits, strict=True)]
    runs = [run for regions, _ in found for *_, new in regions for run in new]
    sizes = iter(encode(runs) if runs else [])
    for tree, old, own, (regions, refused) in zip(trees, texts, edits, found, strict=True):
        before = tree.tokens
        text, *leaf, encoded = edited(tree, old or "", regions, sizes)
        counts = before, tree.tokens, len(text), encoded, len(own or []) - refused, refused
        yield (text if own else old, *leaf), counts


def count_trees(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The leaves of each document: characters and tokens of each.  A null text has none."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                runs = [leaves(x or "") for x in part.column(1).to_pylist()]
                counts = iter(encode([run for own in runs for run in own]))
                tokens = [[next(counts) for _ in own] for own in runs]
                kind = pa.list_(pa.int32())
                chars = [list(map(len, own)) for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(chars, kind), pa.array(tokens, kind)],
                    names=["doc_id", "text", "chars", "tokens"],
                )

    return documents.select("doc_id", "text").mapInArrow(build, TREE_SCHEMA)


def edited_trees(trees: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Each document after its edits (doc_id, start, end, text): its counts, new text and new leaves.

    The result has the columns of ``trees``, so the next edits can start from it, and those of
    ``COUNT_SCHEMA``.  An edit replaces the characters from ``start`` up to ``end`` of the
    stored text; a null ``text`` deletes.  Equal edits count once; overlapping ones and those
    outside the text or with null offsets are refused, so a document's edits are bounded by its
    own length.  Edits without a document are ignored.
    """
    edit = F.struct("start", "end", F.coalesce("text", F.lit("")).alias("text"))
    own = edits.where("start is not null and end is not null").groupBy("doc_id")
    rows = trees.join(own.agg(F.collect_set(edit).alias("edits")), "doc_id", "left")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        for batch in batches:
            for start, end in slices(batch.column(1), ENCODED_CHARS):
                part = batch.slice(start, end - start)
                new, counts = zip(*edited_rows(*(c.to_pylist() for c in part.columns[1:]), encode), strict=True)
                texts, *lists = zip(*new, strict=True)
                columns = [part.column(0), pa.array(texts, pa.string()), *[pa.array(x, pa.list_(pa.int32())) for x in lists]]
                columns += [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    schema = f"{TREE_SCHEMA}, {COUNT_SCHEMA}"
    return rows.select("doc_id", "text", "chars", "tokens", "edits").mapInArrow(apply, schema)


def counts_after_edits(trees: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of each document before and after its edits, as :func:`edited_trees` finds them."""
    return edited_trees(trees, edits, tokenizer).drop("text", "chars", "tokens")
