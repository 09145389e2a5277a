"""Near-duplicate documents by order MinHash, verified by banded alignment.

A sketch value (Marçais and others, 2019) takes the few smallest five-word shingles of a
text under one hash function, each shingle labelled with its occurrence number, and
hashes them in the order in which they stand in the text.  Texts that agree in it are
likely close in edit distance, not merely alike in vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.operators.components import connected_components
from geoheat.session import checkpointed

SHINGLE_WORDS = 5
#: Shingles to a sketch value, and sketch values to a text.
SHINGLES = 2
SKETCHES = 80
#: Share of words that stay in place between near-duplicates, at least.
SIMILARITY = 0.8
#: Counts that sum up which words a text has, for all texts of a group and for pairs to be aligned.
BAG = 256
FINE_BAG = 4096
#: Texts of a group that are compared at a time with as many others.
PART = 256
_CELLS = 4_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def order_sketch(words: np.ndarray, sketches: int = SKETCHES, take: int = SHINGLES) -> np.ndarray:
    """Order MinHash values of a text given as 64-bit word hashes."""
    k = min(SHINGLE_WORDS, len(words))
    grams = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        grams = _mixed(grams + words[i : len(words) - k + 1 + i])
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    nth = np.arange(len(grams)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    grams[order] = _mixed(ranked + nth.astype(np.uint64))  # the nth copy of a shingle is its own
    seeds = _mixed(np.arange(1, sketches + 1, dtype=np.uint64))
    take, out, step = min(take, len(grams)), [], max(1, _CELLS // len(grams))
    for at in range(0, sketches, step):
        values = _mixed(grams ^ seeds[at : at + step, None])
        least = np.empty((len(values), take), np.int64)
        for column in range(take):
            least[:, column] = values.argmin(axis=1)
            values[np.arange(len(values)), least[:, column]] = np.iinfo(np.uint64).max
        least.sort(axis=1)
        value = seeds[at : at + step].copy()
        for column in range(take):
            value = _mixed(value + grams[least[:, column]])
        out.append(value)
    return np.concatenate(out)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, words = batch.column(0), batch.column(1)
        ends, flat = np.asarray(words.offsets), np.asarray(words.values).view(np.uint64)
        codes, sketches, bags = [], [], []
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            own = flat[start:end]
            letters = (own % np.uint64(0xFFFFF) + np.uint64(0x10000)).astype("<u4")
            codes.append(letters.tobytes().decode("utf-32-le"))
            bags.append(np.minimum(np.bincount(letters % BAG, minlength=BAG), 255).astype(np.uint8).tobytes())
            sketches.append(order_sketch(own).view(np.int64) if len(own) else [])
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(codes, pa.string()), pa.array(sketches, pa.list_(pa.int64())), pa.array(bags, pa.binary())],
            names=["doc_id", "letters", "sketch", "bag"],
        )


def sketched(documents: DataFrame) -> DataFrame:
    """Each text with a letter for each word, its sketch, its bag of words, and a key that equal word runs share."""
    text = F.lower(F.coalesce("text", F.lit("")))
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    rows = (
        documents.where("doc_id is not null")
        .select("doc_id", hashes.alias("words"))
        .mapInArrow(_sketched, "doc_id long, letters string, sketch array<long>, bag binary")
    )
    same = F.when(F.length("letters") > 0, F.md5("letters"))
    return checkpointed(rows.withColumns({"same": same, "n": F.length("letters")}), "order-sketches")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``group``, cut only between groups."""
    left = []
    for batch in batches:
        group = batch.column("group").to_numpy()
        before = np.flatnonzero(group != group[-1:])
        cut = int(before[-1]) + 1 if len(before) else 0
        if cut:
            yield pa.Table.from_batches([*left, batch.slice(0, cut)])
            left = []
        left.append(batch.slice(cut))
    if left:
        yield pa.Table.from_batches(left)


def _allowed(longer, similarity: float):
    """Words that may differ between near-duplicates, by the length of the longer text."""
    return (1 - similarity) * longer + 1e-9


def _in_parts(members: DataFrame) -> DataFrame:
    """Members of groups (key, id, and others) dealt to blocks of two parts, so that in large groups too all meet."""
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    members = members.join(sizes, "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    group = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    members = members.withColumns({"group": group, "own": F.col("part") == F.col("other")}).drop("parts", "other")
    return members.repartition("group").sortWithinPartitions("group")


def _near_bags(table: pa.Table, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the texts of one group but different classes whose words could be near enough.

    An edit changes one word for another at most, so bags of words tell texts that are too far apart.
    """
    group, n, classes, part, own = (table.column(c).to_numpy() for c in ("group", "n", "class", "part", "own"))
    bags = np.frombuffer(b"".join(table.column("bag").to_pylist()), np.uint8).reshape(-1, BAG)
    first, step = np.arange(len(group)), 0
    while len(first):
        step += 1
        first = first[first + step < len(group)]
        first = first[group[first] == group[first + step]]
        a, b = first, first + step
        longer, apart = np.maximum(n[a], n[b]), np.abs(n[a] - n[b])
        near = (classes[a] != classes[b]) & (own[a] | (part[a] != part[b])) & (apart <= _allowed(longer, similarity))
        a, b, longer, apart = a[near], b[near], longer[near], apart[near]
        x, y = bags[a], bags[b]
        moved = (np.maximum(x, y) - np.minimum(x, y)).sum(axis=1, dtype=np.int64)
        near = (moved + apart) / 2 <= _allowed(longer, similarity)
        yield a[near], b[near]


def edit_distance(places: dict[str, int], length: int, text: str) -> int:
    """Edit distance of ``text`` to one of ``length`` letters, given as a bit for each place of each letter.

    A column of the usual table is held as the bits of its steps up and down (Myers, 1999).
    """
    mask, last = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = mask, 0, length
    for letter in text:
        same = places.get(letter, 0)
        level = (((same & up) + up) ^ up) | same
        more, less = down | (mask & ~(level | up)), up & level
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(same | down | more)) & mask, more & (same | down) & mask
    return distance


def _fine_bag(text: str) -> np.ndarray:
    """Counts that tell long texts apart by their words, where those of ``BAG`` run together."""
    return np.bincount(np.frombuffer(text.encode("utf-32-le"), "<u4") % FINE_BAG, minlength=FINE_BAG)


def _places(text: str) -> dict[str, int]:
    places = {}
    for i, letter in enumerate(text):
        places[letter] = places.get(letter, 0) | 1 << i
    return places


def _links_between_classes(members: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """Links (id, head) that join all classes with near-duplicates in a common group.

    First the texts are found that could be near one of another class, then these are
    aligned, each pair in one of its groups and only while its classes are apart.
    """
    def could_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            near = np.zeros(len(table), bool)
            for a, b in _near_bags(table, similarity):
                near[a] = near[b] = True
            yield from table.select(["key", "id"]).filter(pa.array(near)).to_batches()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = {}

        def root(label: int) -> int:
            while label in joined:
                label = joined[label]
            return label

        for table in _whole_groups(batches):
            ids, key, classes, texts = (table.column(c).to_pylist() for c in ("id", "key", "class", "letters"))
            keys, links, last = [set(k) for k in table.column("keys").to_pylist()], [], None
            first, second = (np.concatenate(side) for side in zip(*_near_bags(table, similarity), strict=True))
            order = np.argsort(first, kind="stable")
            for a, b in zip(first[order].tolist(), second[order].tolist(), strict=True):
                one, two = root(classes[a]), root(classes[b])
                if one == two:
                    continue
                common = sorted(keys[a] & keys[b])
                if common[(ids[a] + ids[b]) % len(common)] != key[a]:
                    continue
                if a != last:
                    places, words, last = _places(texts[a]), _fine_bag(texts[a]), a
                shorter, longer = sorted((len(texts[a]), len(texts[b])))
                allowed = _allowed(longer, similarity)
                if (np.abs(words - _fine_bag(texts[b])).sum() + longer - shorter) / 2 > allowed:
                    continue
                if edit_distance(places, len(texts[a]), texts[b]) <= allowed:
                    joined[max(one, two)] = min(one, two)
                    links.append((ids[a], ids[b]))
            found = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found.max(axis=1)), pa.array(found.min(axis=1))], names=["id", "head"])

    texts = rows.select(F.col("doc_id").alias("id"), "n", "bag", "letters")
    near = _in_parts(members.join(texts.drop("letters"), "id")).mapInArrow(could_link, "key long, id long")
    near = checkpointed(near.distinct(), "near-another-class")
    texts = near.groupBy("id").agg(F.collect_list("key").alias("keys")).join(texts, "id")
    texts = texts.join(members.select("id", "class").distinct(), "id").withColumn("key", F.explode("keys"))
    return checkpointed(_in_parts(texts).mapInArrow(link, "id long, head long"), "links-between-classes")


def _links(pairs: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """The pairs (id, head) of texts that are near-duplicates, by alignment."""
    letters = rows.select("doc_id", "letters")
    pairs = checkpointed(pairs, "candidates").join(letters.toDF("id", "a"), "id").join(letters.toDF("head", "b"), "head")
    allowed = F.floor(_allowed(F.greatest(F.length("a"), F.length("b")), similarity)).cast("int")
    return pairs.where(F.call_function("levenshtein", "a", "b", allowed) >= 0).select("id", "head")


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id (smallest id in its class) and kept.

    Classes are the connected groups of texts whose word-level edit distance is at most
    ``1 - similarity`` of the longer text.  Texts are compared by their lower-case words; a
    text without words, or null, is alone.  Rows that share an id are one document; rows
    without one are left out.  Other columns are ignored.

    In each group of texts with a common sketch value all are first aligned with one of
    them, so a large group of copies costs a comparison per copy, not per pair.  Then all
    pairs of the group that are not in one class yet are compared.
    """
    rows = sketched(documents)
    texts = rows.where("n > 0").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
    )
    texts = checkpointed(texts, "different-texts")
    keys = texts.select("id", "n", F.explode("sketch").alias("key"))
    heads = keys.groupBy("key").agg(F.min(F.struct("id", "n")).alias("head"), F.count("*").alias("members"))
    heads = checkpointed(heads.where("members > 1"), "sketch-groups")  # so that a join can split a large group
    grouped = checkpointed(keys.join(heads, "key"), "in-groups")
    pairs = (
        grouped.where(F.col("id") != F.col("head.id"))
        .where(F.least("n", "head.n") >= similarity * F.greatest("n", "head.n"))
        .select("id", F.col("head.id").alias("head"))
        .distinct()
    )
    links = _links(pairs, rows, similarity)
    classes = checkpointed(
        connected_components(texts.select(F.col("id").alias("node")), links.toDF("src", "dst")).toDF("id", "class"),
        "first-classes",
    )
    members = grouped.where("members > 2").select("key", "id").join(classes, "id")
    several = members.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most"))
    several = checkpointed(several.where("least < most").select("key"), "groups-of-several-classes")
    more = _links_between_classes(members.join(several, "key"), rows, similarity)
    copies = rows.join(texts.select("same", "id"), "same").select("doc_id", "id")
    edges = classes.where("id != class").union(more).union(copies.where("doc_id != id")).toDF("src", "dst")
    classes = connected_components(rows.select(F.col("doc_id").alias("node")), edges)
    found = classes.toDF("doc_id", "class_id")
    return found.withColumn("kept", F.col("class_id") == F.col("doc_id"))


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller id."""
    repeated = near_duplicate_classes(documents, similarity).where("not kept").select("doc_id")
    return documents.join(repeated, "doc_id", "left_anti").select(documents.columns)
