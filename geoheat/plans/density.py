"""Density clusters of pickups: connected areas where pickups lie densely, whatever their shape.

This is DBSCAN (Ester and others, 1996) by small tiles.  Tiles wholly within reach of each
other need no comparison of points, so most of them are known to be dense, or not, from
their counts, and most clusters grow tile by tile.  Points are compared only where that
leaves a doubt, which is along the edges of dense areas, and there by strips in order of
longitude, so that work grows far less than with the square of the pickups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import hypot

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.functions.grid import DEFAULT_GRID, Grid, in_squares
from geoheat.operators.components import connected_components
from geoheat.operators.validation import valid_points
from geoheat.session import checkpointed

REACH = 0.002
#: A point is dense if one in so many of all points is near it.
ONE_IN = 1000
#: Tiles per reach.
_TILES = 4
#: Room for rounding, in tiles.
_ROOM = 1e-4
#: Pairs of points compared at once.
_PAIRS = 2_000_000
TILE = ["tx", "ty"]


def _steps() -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Steps to the tiles whose points are all near, and to those where only some may be."""
    around = [(x, y) for x in range(-_TILES - 1, _TILES + 2) for y in range(-_TILES - 1, _TILES + 2)]
    near = [(x, y) for x, y in around if hypot(abs(x) + 1, abs(y) + 1) <= _TILES - _ROOM]
    some = [(x, y) for x, y in around if hypot(max(abs(x) - 1, 0), max(abs(y) - 1, 0)) <= _TILES + _ROOM]
    return near, [step for step in some if step not in near]


def _moved(rows: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """Every row once for each step, with the tile it leads to."""
    step = F.array(*[F.struct(F.lit(x).alias("dx"), F.lit(y).alias("dy")) for x, y in steps])
    others = [c for c in rows.columns if c not in TILE]
    return rows.select("*", F.inline(step)).select(
        *others, (F.col("tx") + F.col("dx")).alias("tx"), (F.col("ty") + F.col("dy")).alias("ty"))


def _strips(lon: np.ndarray, lat: np.ndarray) -> Iterator[tuple[float, float, np.ndarray]]:
    """Places of points in strips of latitude, each by longitude, with the strip's lowest and highest latitude."""
    height = max(np.ptp(lat), 1e-9) / max(1, int(len(lat) ** 0.5 / 3))
    strip = ((lat - lat.min()) / height).astype(np.int64)
    order = np.lexsort((lon, strip))
    for own in np.split(order, np.flatnonzero(np.diff(strip[order])) + 1):
        yield lat[own].min(), lat[own].max(), own


def _pairs(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every range's number with every place in it, some million pairs at a time."""
    sizes = np.maximum(ends - starts, 0)
    before, at = np.r_[0, sizes.cumsum()], 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(before, before[at] + _PAIRS, "right")) - 1)
        own = np.repeat(np.arange(at, end), sizes[at:end])
        yield own, np.arange(before[at], before[end]) + (starts - before[:-1])[own]
        at = end


def _weight_near(x: np.ndarray, y: np.ndarray, lon: np.ndarray, lat: np.ndarray, n: np.ndarray,
                 reach: float) -> np.ndarray:
    """The pickups within reach of each point; only those close to the limit are compared one by one."""
    found, room = np.zeros(len(x), np.int64), reach * _ROOM
    for low, high, own in _strips(lon, lat):
        px, py, weights = lon[own], lat[own], n[own]
        before = np.r_[0, weights.cumsum()]
        least = np.maximum(np.maximum(low - y, y - high), 0)
        at = np.flatnonzero(least <= reach + room)
        px_at, py_at = x[at], y[at]
        may = np.sqrt((reach + room) ** 2 - np.minimum(least[at], reach + room) ** 2)
        sure = (reach - room) ** 2 - np.maximum(np.abs(py_at - low), np.abs(py_at - high)) ** 2
        first, last = np.searchsorted(px, px_at - may), np.searchsorted(px, px_at + may, "right")
        width = np.sqrt(np.maximum(sure, 0))
        left = np.where(sure > 0, np.searchsorted(px, px_at - width), last)
        right = np.where(sure > 0, np.searchsorted(px, px_at + width, "right"), last)
        found[at] += before[right] - before[left]
        for starts, ends in ((first, left), (right, last)):
            for point, other in _pairs(starts, ends):
                near = np.round(np.hypot(px_at[point] - px[other], py_at[point] - py[other]), 9) <= reach
                found[at] += np.bincount(point[near], weights[other[near]], len(at)).astype(np.int64)
    return found


def _closest(x: np.ndarray, y: np.ndarray, lon: np.ndarray, lat: np.ndarray,
             reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The points with another one within reach, and the place of the closest, ties to the smallest lon, then lat."""
    strips, room = list(_strips(lon, lat)), reach * _ROOM
    limit, found = np.full(len(x), reach), [np.empty((3, 0))]
    for low, high, own in strips:
        at = np.flatnonzero(np.maximum(low - y, y - high) <= limit)
        place = np.searchsorted(lon[own], x[at])
        for beside in (np.maximum(place - 1, 0), np.minimum(place, len(own) - 1)):
            other = own[beside]
            limit[at] = np.minimum(limit[at], np.hypot(x[at] - lon[other], y[at] - lat[other]))
    limit += room
    for low, high, own in strips:
        least = np.maximum(np.maximum(low - y, y - high), 0)
        at = np.flatnonzero(least <= limit)
        width = np.sqrt(limit[at] ** 2 - least[at] ** 2)
        px = lon[own]
        for point, other in _pairs(np.searchsorted(px, x[at] - width), np.searchsorted(px, x[at] + width, "right")):
            point, other = at[point], own[other]
            distance = np.round(np.hypot(x[point] - lon[other], y[point] - lat[other]), 9)
            near = distance <= reach
            found.append(np.stack([point[near], other[near], distance[near]]))
    point, other, distance = np.concatenate(found, axis=1)
    point, other = point.astype(np.int64), other.astype(np.int64)
    order = np.lexsort((lat[other], lon[other], distance, point))
    point, first = np.unique(point[order], return_index=True)
    return point, other[order][first]


def _in_blocks(points: DataFrame, others: DataFrame, answer: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
               returns: str) -> DataFrame:
    """What ``answer`` gives for the points of each block of tiles and all others that may be within reach of them."""
    block = {c: F.floor(F.col(c) / (_TILES + 1)) for c in TILE}
    points = points.withColumns(block)
    around = [(x, y) for x in (-1, 0, 1) for y in (-1, 0, 1)]
    others = _moved(others.withColumns(block), around).join(points.select(*TILE).distinct(), TILE, "left_semi")

    others = others.toDF(*others.columns)  # columns of its own, as both sides may come from one table

    def answered(own: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        # In order of longitude, searches for neighbouring points read the same memory.
        return answer(own.sort_values("lon", ignore_index=True), near)
    return points.groupBy(*TILE).cogroup(others.groupBy(*TILE)).applyInPandas(answered, returns)


def _dense(located: DataFrame, reach: float, one_in: int) -> DataFrame:
    """The locations with whether they are dense (``core``)."""
    near, some = _steps()
    total = located.agg(F.sum("n")).first()[0]
    tiles = checkpointed(located.groupBy(*TILE).agg(F.sum("n").alias("n")), "tile-counts")
    sent = _moved(tiles.select(*TILE, F.col("n").alias("sure"), F.col("n").alias("most")), near).unionByName(
        _moved(tiles.select(*TILE, F.lit(0).cast("bigint").alias("sure"), F.col("n").alias("most")), some))
    sums = sent.groupBy(*TILE).agg(F.sum("sure").alias("sure"), F.sum("most").alias("most"))
    tiles = checkpointed(tiles.select(*TILE).join(sums, TILE), "tile-bounds")
    bounded = located.join(tiles.where(F.col("most") * one_in >= F.lit(total)), TILE)
    known = F.col("sure") * one_in >= F.lit(total)

    def dense(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        x, y, lon, lat, n = (part[c].to_numpy() for part, c in (
            (own, "lon"), (own, "lat"), (others, "lon"), (others, "lat"), (others, "n")))
        return own.loc[_weight_near(x, y, lon, lat, n, reach) * one_in >= total, ["lon", "lat"]]
    found = _in_blocks(bounded.where(~known).select(*TILE, "lon", "lat"), located, dense, "lon double, lat double")
    core = bounded.where(known).select("lon", "lat").unionByName(found).withColumn("core", F.lit(True))
    return checkpointed(located.join(core, ["lon", "lat"], "left").fillna(False, "core"), "dense-locations")


def _clustered(core: DataFrame, reach: float) -> DataFrame:
    """The dense locations with their ``cluster``."""
    near, some = _steps()
    tile = F.col("tx") * 2**32 + F.col("ty")
    tiles = checkpointed(core.select(*TILE).distinct(), "dense-tiles")
    sure = _moved(tiles.withColumn("src", tile), [step for step in near if step > (0, 0)]).join(tiles, TILE)
    area = connected_components(tiles.select(tile.alias("node")), sure.select("src", tile.alias("dst")))
    areas = tiles.withColumn("node", tile).join(area, "node").select(*TILE, F.col("component").alias("area"))
    areas = checkpointed(areas, "dense-areas")
    # Only tiles of different areas can still join two of them.
    border = _moved(areas.withColumnRenamed("area", "other"), some).join(areas, TILE).where("other != area")
    facing = core.join(areas, TILE).join(border.select(*TILE).distinct(), TILE, "left_semi")

    def joined(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        links = [(int(src), int(dst)) for dst, part in others.groupby("area") for src in own["area"].iloc[
            _closest(own["lon"].to_numpy(), own["lat"].to_numpy(), part["lon"].to_numpy(), part["lat"].to_numpy(),
                     reach)[0]].unique() if src < dst]
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")
    facing = facing.select(*TILE, "lon", "lat", "area")
    links = _in_blocks(facing, facing, joined, "src long, dst long")
    clusters = connected_components(areas.select(F.col("area").alias("node")), links)
    clusters = clusters.select(F.col("node").alias("area"), F.col("component").alias("cluster"))
    return checkpointed(core.join(areas.join(clusters, "area"), TILE), "clustered-locations")


def pickup_density_clusters(trips: DataFrame, reach: float = REACH, one_in: int = ONE_IN,
                            grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row per cluster: its first dense point, its dense and all pickups, and its bounds.

    A pickup is dense if at least one in ``one_in`` of all pickups in the window's squares lie
    within ``reach`` degrees, itself included.  Dense pickups near each other share a
    cluster, and others join that of the closest dense pickup within reach.
    """
    points = valid_points(trips, keep=()).where(in_squares("lon", "lat", grid))
    at = lambda c: F.floor(F.col(c) / (reach / _TILES))
    located = points.groupBy("lon", "lat").agg(F.count("*").alias("n"))
    located = checkpointed(located.withColumns({"tx": at("lon"), "ty": at("lat")}), "pickup-locations")
    located = _dense(located, reach, one_in)
    core = _clustered(located.where("core"), reach)
    near, some = _steps()
    close = _moved(core.select(*TILE).distinct(), near + some).distinct()

    def attached(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        point, other = _closest(*(part[c].to_numpy() for part in (own, others) for c in ("lon", "lat")), reach)
        return own.iloc[point][["lon", "lat", "n"]].assign(cluster=others["cluster"].to_numpy()[other])
    edge = _in_blocks(located.where("not core").select(*TILE, "lon", "lat", "n").join(close, TILE, "left_semi"),
                      core.select(*TILE, "lon", "lat", "cluster"), attached,
                      "lon double, lat double, n long, cluster long")
    columns = ["lon", "lat", "n", "cluster"]
    members = core.select(*columns, F.lit(True).alias("core")).unionByName(edge.select(*columns, F.lit(False).alias("core")))
    first = F.min(F.when(F.col("core"), F.struct("lon", "lat")))
    return members.groupBy("cluster").agg(
        first.alias("first"), F.sum(F.when(F.col("core"), F.col("n"))).alias("core_pickups"), F.sum("n").alias("pickups"),
        F.min("lon").alias("min_lon"), F.min("lat").alias("min_lat"),
        F.max("lon").alias("max_lon"), F.max("lat").alias("max_lat"),
    ).select(F.col("first.lon").alias("core_lon"), F.col("first.lat").alias("core_lat"), "core_pickups", "pickups",
             "min_lon", "min_lat", "max_lon", "max_lat")
