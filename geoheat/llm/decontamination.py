"""Find benchmark items in documents by SimHash fingerprints of item-sized windows.

A window is looked at where a document shares a five-word shingle with an item, placed as
the item would stand there; without a common shingle no window can be similar.  Each
window and item has a 64-bit SimHash of its shingles.  Of four 16-bit blocks, fingerprints
within 19 bits differ by at most four bits in one, so looking up every block with up to two
bits changed on either side finds them all (after Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.session import checkpointed

SHINGLE_WORDS = 5
#: Least similarity of a window and an item: common shingles of all, counted with repeats.
SIMILARITY = 0.8
RADIUS = 19
_BLOCK_BITS = 16


def shingles(text: Column) -> Column:
    """Hashes of all runs of five lower-case words, in order; none for shorter or null texts."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    runs = lambda w: F.transform(
        F.slice(w, SHINGLE_WORDS, F.greatest(F.size(w), F.lit(SHINGLE_WORDS))),
        lambda last, i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS - 1)], last),
    )
    # The words are bound once, as the only element of an array.
    return F.coalesce(F.transform(F.array(words), runs)[0], F.array().cast("array<long>"))


def simhash(hashes: Column) -> Column:
    """64 bits: each is set if more than half of the hashes have it."""
    bit = lambda b: F.aggregate(
        hashes, F.lit(0), lambda n, h: n + F.call_function("getbit", h, b).cast("int")
    )
    bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda b: F.when(bit(b) * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(
            F.lit(0).cast("long")
        ),
    )
    return F.aggregate(bits, F.lit(0).cast("long"), lambda x, y: x.bitwiseOR(y))


def _counted(hashes: Column) -> Column:
    """The hashes with repeats told apart, so that set operations count them."""
    return F.transform(
        F.array(F.array_sort(hashes)),
        lambda s: F.transform(s, lambda h, i: F.xxhash64(h, i - F.array_position(s, h))),
    )[0]


def _blocks(fingerprint: Column, changes: int) -> Column:
    """(block, value) of each block of a fingerprint with up to ``changes`` bits changed."""
    flips = [c for n in range(changes + 1) for c in combinations(range(_BLOCK_BITS), n)]
    masks = [sum(1 << b for b in bits) for bits in flips]
    masks = F.array(*map(F.lit, masks))

    def block(k: int) -> Column:
        own = F.shiftrightunsigned(fingerprint, k * _BLOCK_BITS).bitwiseAND(0xFFFF).cast("int")
        return F.transform(
            masks, lambda mask: F.struct(F.lit(k).alias("block"), own.bitwiseXOR(mask).alias("value"))
        )

    return F.explode(F.concat(*map(block, range(64 // _BLOCK_BITS))))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Items found in documents: doc_id, item_id, first_word (from 0), similarity of the best window.

    Items and documents with fewer than five words, or null texts, match nothing, and rows
    without an id are left out.  Copies of a document each match.  Other columns are ignored.
    """
    items = benchmark.where("item_id is not null").select("item_id", shingles(F.col("text")).alias("item"))
    items = checkpointed(items.where(F.size("item") > 0), "benchmark-shingles")
    places = checkpointed(
        items.select(F.size("item").alias("size"), F.posexplode("item").alias("at", "shingle")).distinct(),
        "benchmark-places",
    )
    texts = documents.where("doc_id is not null").select("doc_id", shingles(F.col("text")).alias("all"))
    windows = (
        texts.select("doc_id", F.posexplode("all").alias("place", "shingle"))
        .join(places, "shingle")
        .select("doc_id", "size", (F.col("place") - F.col("at")).alias("start"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "size")).alias("windows"))
    )
    windows = checkpointed(windows, "item-windows")
    first = F.greatest(F.col("w.start"), F.lit(0))
    length = F.col("w.start") + F.col("w.size") - first
    windows = (
        texts.join(windows, "doc_id")
        .select("doc_id", "all", F.explode("windows").alias("w"))
        .select("doc_id", first.alias("first_word"), F.slice("all", first + 1, length).alias("window"))
    )
    windows = checkpointed(windows.withColumn("print", simhash(F.col("window"))), "window-fingerprints")
    near = _blocks(F.col("print"), 2)
    items = items.withColumn("item_print", simhash(F.col("item")))
    pairs = (
        windows.select(F.col("print"), F.size("window").alias("n")).distinct().select("*", near.alias("near"))
        .join(
            items.select("item_id", "item_print", F.size("item").alias("m"), _blocks(F.col("item_print"), 2).alias("near")),
            "near",
        )
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .where(F.least("n", "m") >= similarity * F.greatest("n", "m"))
        .select("print", "item_id")
        .distinct()
    )
    both = windows.join(pairs, "print").join(items.select("item_id", "item"), "item_id")
    ours, theirs = _counted(F.col("window")), _counted(F.col("item"))
    score = F.size(F.array_intersect(ours, theirs)) / F.size(F.array_union(ours, theirs))
    return (
        both.select("doc_id", "item_id", "first_word", score.alias("similarity"))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by("first_word", F.struct("similarity", -F.col("first_word"))).alias("first_word"), F.max("similarity").alias("similarity"))
    )


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = benchmark_matches(documents, benchmark, similarity).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
