"""All pairs of embeddings above a cosine, by traversing two cover trees at once.

A cover tree (Beygelzimer, Kakade and Langford, 2006) holds points in nested levels: the
centres of a level lie within half the radius of the level above.  Two trees are compared
level by level, and a pair of nodes is left out when its centres are farther apart than
both covering radii and the link distance together.  What remains at the last level is
compared exactly, so no link is lost.

Vectors are dealt to blocks of bounded size, each with its own tree, and every task
traverses the trees of two blocks.  Blocks follow the clusters of a bounded sample, so
that pairs of far blocks are never met; vectors without clusters leave nothing to prune,
and then each block meets every other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.operators.components import connected_components
from geoheat.session import checkpointed

SIMILARITY = 0.95
#: Vectors to a block, about.
BLOCK = 3000
#: Vectors that the clusters are taken from, at most.
SAMPLE = 2000
#: Copies of vectors, for the blocks they meet, that a task holds at a time.
COPIES = 20_000
_DENSE = 0.02
_SLACK = 1e-6


def unit(vectors) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover(points: np.ndarray, radius: float, centres: np.ndarray, most: int | None = None) -> np.ndarray | None:
    """The centres and further points so that each point is within ``radius`` of one; None for more than ``most``."""
    for start in range(0, len(points), 256):
        if most is not None and len(centres) > most:
            return None
        part = np.arange(start, min(start + 256, len(points)))
        open_ = _distance(points[part], points[centres]).min(1) > radius
        part, new = part[open_], []
        near = _distance(points[part], points[part]) <= radius
        left = np.ones(len(part), bool)
        for i in range(len(part)):
            if left[i]:
                new.append(part[i])
                left &= ~near[i]
        centres = np.concatenate([centres, np.array(new, np.int64)])
    return centres


class CoverTree:
    """Levels of (centres, covering radii, place of each centre's parent in the level above)."""

    def __init__(self, points: np.ndarray, least: float):
        self.points, centres, radius = points, np.zeros(1, np.int64), 2.0
        nested = [centres]
        while radius > least:
            radius /= 2
            # A level of almost all points would prune nothing that the points themselves don't.
            centres = cover(points, radius, centres, len(points) // 4)
            if centres is None:
                break
            nested.append(centres)
        nested.append(np.arange(len(points)))
        self.levels = []
        below = np.arange(len(points))  # for each point, its ancestor's place in the level at hand
        for upper, level in zip([*reversed(nested[:-1]), None], reversed(nested), strict=True):
            far = np.linalg.norm(points - points[level[below]], axis=1)
            reach = np.zeros(len(level))
            np.maximum.at(reach, below, far)
            parent = np.zeros(len(level), np.int64)
            if upper is not None:
                for at in range(0, len(level), 1024):
                    parent[at : at + 1024] = _distance(points[level[at : at + 1024]], points[upper]).argmin(1)
            self.levels.insert(0, (level, reach, parent))
            below = parent[below]


def linked(a: CoverTree, b: CoverTree, similarity: float) -> np.ndarray:
    """Which points of two trees have at least this cosine, as a matrix."""
    reach = np.sqrt(2 - 2 * similarity) + _SLACK
    depth = max(len(a.levels), len(b.levels))
    level = lambda tree, i: tree.levels[max(0, i - depth + len(tree.levels))]  # both end at the points
    pairs = np.ones((1, 1), bool)
    for i in range(depth):
        (ours, r, up), (theirs, s, across) = level(a, i), level(b, i)
        if i > depth - len(a.levels):
            pairs = pairs[up]
        if i > depth - len(b.levels):
            pairs = pairs[:, across]
        if i == depth - 1:  # the points themselves
            break
        if pairs.mean() > _DENSE:
            pairs &= _distance(a.points[ours], b.points[theirs]) <= r[:, None] + s + reach
        else:
            x, y = np.nonzero(pairs)
            far = np.linalg.norm(a.points[ours[x]] - b.points[theirs[y]], axis=1)
            pairs[x, y] = far <= r[x] + s[y] + reach
    if pairs.mean() > _DENSE:
        # Single precision, with room for its rounding, leaves few pairs to compare in double.
        room = 1e-6 * max(16, a.points.shape[1])
        pairs &= a.points.astype(np.float32) @ b.points.astype(np.float32).T >= similarity - room
    if pairs.mean() > _DENSE:
        return pairs & (a.points @ b.points.T >= similarity)
    x, y = np.nonzero(pairs)
    pairs[x, y] = np.einsum("ij,ij->i", a.points[x], b.points[y]) >= similarity
    return pairs


def _groups(links: np.ndarray, ours: np.ndarray, theirs: np.ndarray) -> Iterator[tuple[int, int]]:
    """An edge from each linked id to the least id that it is connected with in the matrix."""
    across = np.ascontiguousarray(links.T)
    rows, columns = links.any(1), links.any(0)
    while rows.any():
        group, new = {int(ours[rows.argmax()])}, np.array([rows.argmax()])
        while len(new):
            rows[new] = False
            met = np.flatnonzero(links[new].any(0) & columns)
            columns[met] = False
            new = np.flatnonzero(across[met].any(0) & rows) if len(met) else met
            group |= set(theirs[met].tolist()) | set(ours[new].tolist())
        least = min(group)
        yield from ((x, least) for x in group if x != least)


def _centres(vectors: DataFrame, n_blocks: int) -> np.ndarray:
    """Centres of the finest level of a sample's cover tree that has no more than ``n_blocks``."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").collect()
    points, centres, radius = unit([r[0] for r in sample]), np.zeros(1, np.int64), 2.0
    while radius > 0.1:
        radius /= 2
        finer = cover(points, radius, centres)
        if len(finer) > n_blocks:
            break
        centres = finer
    return points[centres]


def embedding_links(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors link when their cosine is at least ``similarity``.  Null, zero and empty vectors,
    and those with null or non-finite parts, link with nothing.  ``component_id`` is the least
    id that links lead to.  Vectors of different lengths do not link.  Rows without an id are
    left out; rows that share one count as several vectors.  Other columns are ignored.
    """
    good = F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    rows = embeddings.where("vec_id is not null").select(
        "vec_id", F.when(F.coalesce(good, F.lit(False)), F.col("embedding")).alias("embedding")
    )
    same = F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y"))
    rows = rows.withColumn("same", same)
    known = rows.where("embedding is not null")
    vectors = checkpointed(
        known.groupBy("same").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("embedding").alias("embedding")
        ),
        "different-vectors",
    )
    all_ids = rows.select("vec_id").distinct()
    sizes = vectors.groupBy(F.size("embedding").alias("d")).count().collect()  # one row per length
    if not sizes:
        return all_ids.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    parts = [_links(vectors.where(F.size("embedding") == s["d"]), s["count"], similarity) for s in sizes]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    found = checkpointed(found, "vector-links")
    own = known.select("vec_id", "same").join(vectors.select("same", "id", "n"), "same")
    edges = found.where("n = 0").select(F.col("id").alias("src"), F.col("other").alias("dst"))
    edges = edges.union(own.where("vec_id != id").select("vec_id", "id"))
    components = connected_components(all_ids.select(F.col("vec_id").alias("node")), edges)
    counts = found.where("n > 0").groupBy("id").agg(F.sum("n").alias("others"))
    counts = own.join(counts, "id", "left").groupBy("vec_id").agg(
        F.max(F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    )
    return (
        components.toDF("vec_id", "component_id")
        .join(counts, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                (F.col("vec_id") == F.col("component_id")).alias("kept"))
    )


def pieces(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The frames cut into ones of at most ``rows`` rows."""
    return (frame.iloc[at : at + rows] for frame in frames for at in range(0, len(frame), rows))


def _links(vectors: DataFrame, count: int, similarity: float) -> DataFrame:
    """(id, other, n): with n = 0 an edge, else n vectors linked with ``id`` in one pair of blocks."""
    n_blocks = -(-count // BLOCK)
    centres = _centres(vectors, n_blocks)
    reach = float(np.sqrt(2 - 2 * similarity)) + _SLACK

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                far = _distance(unit(frame["embedding"]), centres)
                yield frame.assign(centre=far.argmin(1), far=far.min(1))

    schema = "id long, n long, embedding array<double>, centre long, far double"
    vectors = vectors.select("id", "n", F.col("embedding").cast("array<double>").alias("embedding"))
    placed = checkpointed(vectors.mapInPandas(place, schema), "placed-vectors")
    # One row per cluster, of which there are no more than blocks.
    clusters = placed.groupBy("centre").agg(F.count("*").alias("size"), F.max("far").alias("far")).collect()
    blocks = [(c["centre"], i, c["far"]) for c in clusters for i in range(-(-c["size"] // BLOCK))]
    centre, radius = centres[[b[0] for b in blocks]], np.array([b[2] for b in blocks])
    numbers = {(c, i): k for k, (c, i, _) in enumerate(blocks)}
    parts = {c["centre"]: -(-c["size"] // BLOCK) for c in clusters}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near = cache(lambda b: np.flatnonzero(_distance(centre[[b]], centre)[0] <= radius[b] + radius + reach))
        step = max(1, COPIES // len(blocks))
        for frame in pieces(frames, step):
            own = [numbers[c, h % parts[c]] for c, h in zip(frame["centre"], frame["hash"], strict=True)]
            met = [near(b) for b in own]
            out = frame[["id", "n", "embedding"]].assign(
                block=own, low=[np.minimum(m, b) for m, b in zip(met, own, strict=True)],
                high=[np.maximum(m, b) for m, b in zip(met, own, strict=True)],
            )
            yield out.explode(["low", "high"]).astype({"low": "int64", "high": "int64"})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        first = frame["block"] == frame["low"]
        sides = [frame[first], frame[~first]] if (frame["low"] != frame["high"]).any() else [frame, frame]
        if not len(sides[1]):
            return pd.DataFrame({"id": [], "other": [], "n": []})
        trees = [CoverTree(unit(side["embedding"]), reach / 4) for side in sides[: 1 + (sides[0] is not sides[1])]]
        links = linked(trees[0], trees[-1], similarity)
        ids = [side["id"].to_numpy() for side in sides]
        if sides[0] is sides[1]:
            np.fill_diagonal(links, False)
            links |= links.T
        pairs = [(ids[0], links @ sides[1]["n"].to_numpy(np.float64))]
        if sides[0] is not sides[1]:
            pairs.append((ids[1], links.T @ sides[0]["n"].to_numpy(np.float64)))
        out = [(int(i), int(i), int(n)) for own, total in pairs for i, n in zip(own, total, strict=True) if n]
        out += [(a, b, 0) for a, b in _groups(links, *ids)]
        return pd.DataFrame(out, columns=["id", "other", "n"])

    dealt = placed.select("id", "n", "embedding", "centre", F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("hash"))
    dealt = dealt.mapInPandas(deal, "id long, n long, embedding array<double>, block long, low long, high long")
    return dealt.groupBy("low", "high").applyInPandas(compare, "id long, other long, n long")
