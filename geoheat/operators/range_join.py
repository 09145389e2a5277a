"""Spatial range joins between points and axis-aligned rectangles, as equi-joins on tiles.

A rectangle test between every point and every zone is a nested loop.  Instead
each zone is cut into the square tiles it overlaps and each point gets the one
tile it falls in; joining on the tile and then applying the exact closed test
finds every containing zone once.  Because a point has exactly one tile per
level, no pair is produced twice and no deduplication is needed.

Tiles come in levels: level 0 tiles are ``tile_deg`` wide and each level is
``LEVEL_FACTOR`` times wider.  A zone uses the finest level at which it spans at
most ``max_tiles`` tiles, so a city-sized rectangle does not explode into
millions of rows.  Coordinates are clamped to +-``TILE_CLAMP_DEG`` before tiling,
which keeps indices bounded for any finite value while preserving order, so the
exact test still decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.session import checkpointed

TILE_DEG = 0.02
LEVEL_FACTOR = 16
LEVELS = 4
MAX_TILES_PER_ZONE = 256
TILE_CLAMP_DEG = 512.0
# Tile rows up to this count are broadcast to every task; larger zone tables
# are joined by shuffling both sides on the tile.
BROADCAST_MAX_TILE_ROWS = 1_000_000

BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")
_ZB = {b: f"_z_{b}" for b in BOUNDS}


def _sizes(tile_deg: float) -> list[float]:
    return [tile_deg * LEVEL_FACTOR**lvl for lvl in range(LEVELS)]


def tile_of(coord: Column, size: Column | float) -> Column:
    """The tile index of a coordinate for a tile width (monotonic in the coordinate)."""
    size_c = size if isinstance(size, Column) else F.lit(size)
    clamped = F.least(F.greatest(coord, F.lit(-TILE_CLAMP_DEG)), F.lit(TILE_CLAMP_DEG))
    return F.floor(clamped / size_c)


def _level_size(level: Column, tile_deg: float) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in _sizes(tile_deg)]), level + 1)


def _own_level(tile_deg: float, max_tiles: int) -> Column:
    """The finest level at which a zone spans at most ``max_tiles`` tiles."""
    choices = []
    for lvl, size in enumerate(_sizes(tile_deg)):
        nx = tile_of(F.col(_ZB["max_lon"]), size) - tile_of(F.col(_ZB["min_lon"]), size) + 1
        ny = tile_of(F.col(_ZB["max_lat"]), size) - tile_of(F.col(_ZB["min_lat"]), size) + 1
        choices.append(F.when(nx * ny <= max_tiles, F.lit(lvl)))
    return F.coalesce(*choices, F.lit(LEVELS - 1))


def _explode_tiles(df: DataFrame, level: Column, tile_deg: float) -> DataFrame:
    size = _level_size(level, tile_deg)
    return (
        df.withColumn("_level", level)
        .withColumn("_tx", F.explode(F.sequence(tile_of(F.col(_ZB["min_lon"]), size),
                                                tile_of(F.col(_ZB["max_lon"]), size))))
        .withColumn("_ty", F.explode(F.sequence(tile_of(F.col(_ZB["min_lat"]), size),
                                                tile_of(F.col(_ZB["max_lat"]), size))))
    )


def _rename_bounds(zones: DataFrame) -> DataFrame:
    for b in BOUNDS:
        zones = zones.withColumnRenamed(b, _ZB[b])
    return zones


def contains(lon: Column, lat: Column) -> Column:
    """Closed containment of a point in the renamed zone bounds (edges and corners inside)."""
    return (
        (lon >= F.col(_ZB["min_lon"])) & (lon <= F.col(_ZB["max_lon"]))
        & (lat >= F.col(_ZB["min_lat"])) & (lat <= F.col(_ZB["max_lat"]))
    )


@dataclass
class ZoneIndex:
    """Zones cut into tiles, ready to be joined with points.

    ``zones`` must hold non-inverted rectangles with columns ``min_lon``,
    ``min_lat``, ``max_lon``, ``max_lat``; its other columns are carried to the
    matches.  Building the index runs one small job over the zone table to learn
    which levels are in use and how many tile rows there are, which decides
    between a broadcast and a shuffled join.
    """

    tiles: DataFrame
    levels: list[int]
    tile_rows: int
    zone_rows: int
    broadcast: bool
    tile_deg: float
    payload: list[str]

    @staticmethod
    def build(zones: DataFrame, tile_deg: float = TILE_DEG, max_tiles: int = MAX_TILES_PER_ZONE,
              broadcast_max_rows: int = BROADCAST_MAX_TILE_ROWS) -> "ZoneIndex":
        payload = [c for c in zones.columns if c not in BOUNDS]
        renamed = _rename_bounds(zones).withColumn("_level", _own_level(tile_deg, max_tiles))
        tiles = _explode_tiles(renamed.drop("_level"), _own_level(tile_deg, max_tiles), tile_deg)
        size = _level_size(F.col("_level"), tile_deg)
        span = ((tile_of(F.col(_ZB["max_lon"]), size) - tile_of(F.col(_ZB["min_lon"]), size) + 1)
                * (tile_of(F.col(_ZB["max_lat"]), size) - tile_of(F.col(_ZB["min_lat"]), size) + 1))
        stats = renamed.groupBy("_level").agg(
            F.count(F.lit(1)).alias("zones"), F.sum(span).alias("tiles")).collect()
        levels = sorted(int(r["_level"]) for r in stats) or [0]
        rows = sum(int(r["tiles"]) for r in stats)
        zone_rows = sum(int(r["zones"]) for r in stats)
        return ZoneIndex(tiles, levels, rows, zone_rows, rows <= broadcast_max_rows, tile_deg, payload)

    def point_tiles(self, points: DataFrame, lon: str, lat: str) -> DataFrame:
        """Points with one ``(_level, _tx, _ty)`` row per tile level in use."""
        sizes = _sizes(self.tile_deg)
        if len(self.levels) == 1:
            lvl = self.levels[0]
            return (points.withColumn("_level", F.lit(lvl))
                    .withColumn("_tx", tile_of(F.col(lon), sizes[lvl]))
                    .withColumn("_ty", tile_of(F.col(lat), sizes[lvl])))
        per_level = F.array(*[
            F.struct(F.lit(lvl).alias("_level"), tile_of(F.col(lon), sizes[lvl]).alias("_tx"),
                     tile_of(F.col(lat), sizes[lvl]).alias("_ty"))
            for lvl in self.levels
        ])
        return points.select("*", F.inline(per_level))

    def match(self, points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
        """Every (point row, zone row) pair with the point inside the zone.

        Output: the point's columns plus the zones' payload columns.
        """
        side = F.broadcast(self.tiles) if self.broadcast else self.tiles
        keyed = self.point_tiles(points, lon, lat)
        joined = keyed.join(side, ["_level", "_tx", "_ty"]).where(contains(F.col(lon), F.col(lat)))
        return joined.select(*points.columns, *self.payload)


def fold_zones(zones: DataFrame) -> DataFrame:
    """Distinct rectangle texts with their bounds, multiplicity ``_mult`` and a numeric id ``_zid``.

    Joins and aggregations that multiply rows (origin-destination pairs) then
    carry 8-byte ids instead of texts, which are looked up once at the end.
    The table is materialised, which fixes the ids and gives the planner its
    true (small) size.
    """
    folded = zones.groupBy("rectangle", *BOUNDS).agg(F.count(F.lit(1)).alias("_mult"))
    return checkpointed(folded.withColumn("_zid", F.monotonically_increasing_id()))


def zone_point_counts(points: DataFrame, zones: DataFrame, keys: Sequence[str] = (),
                      lon: str = "lon", lat: str = "lat", tile_deg: float = TILE_DEG,
                      broadcast_max_rows: int = BROADCAST_MAX_TILE_ROWS) -> DataFrame:
    """``keys, rectangle, no_of_points``: see :func:`zone_point_counts_bounded`."""
    return zone_point_counts_bounded(points, zones, keys, lon, lat, tile_deg, broadcast_max_rows)[0]


def zone_point_counts_bounded(points: DataFrame, zones: DataFrame, keys: Sequence[str] = (),
                              lon: str = "lon", lat: str = "lat", tile_deg: float = TILE_DEG,
                              broadcast_max_rows: int = BROADCAST_MAX_TILE_ROWS) -> tuple[DataFrame, int]:
    """``keys, rectangle, no_of_points`` and the number of distinct rectangle texts.

    Counts (zone row, point row) pairs per rectangle text.  Zone lines repeating a text are folded into a multiplicity first, so a text
    listed k times still counts each point k times.  With a broadcast index the
    points stream through a hash join and are counted per task before any
    shuffle; with a shuffled index the points are first reduced to distinct
    locations with a weight, which also defuses a hot repeated point.
    """
    folded = zones.groupBy("rectangle", *BOUNDS).agg(F.count(F.lit(1)).alias("_mult"))
    index = ZoneIndex.build(folded, tile_deg, broadcast_max_rows=broadcast_max_rows)
    if index.broadcast:
        pairs = index.match(points.select(*keys, lon, lat), lon, lat)
        weight = F.col("_mult")
    else:
        located = points.groupBy(*keys, lon, lat).agg(F.count(F.lit(1)).alias("_w"))
        pairs = index.match(located, lon, lat)
        weight = F.col("_w") * F.col("_mult")
    counts = pairs.groupBy(*keys, "rectangle").agg(F.sum(weight).cast("bigint").alias("no_of_points"))
    return counts, index.zone_rows


def intersecting_pairs(zones: DataFrame, tile_deg: float = TILE_DEG,
                       max_tiles: int = MAX_TILES_PER_ZONE) -> DataFrame:
    """Unordered pairs of different rectangle texts whose closed areas share a point.

    ``zones`` holds one row per distinct text with its bounds.  Each zone is tiled
    at its own level and at every coarser one; a pair is compared at the coarser
    of the two zones' levels and reported only from the tile holding the lower
    left corner of the overlap, so each pair appears exactly once.
    """
    renamed = _rename_bounds(zones.select("rectangle", *BOUNDS))
    with_level = renamed.withColumn("_own", _own_level(tile_deg, max_tiles))
    own = _explode_tiles(with_level, F.col("_own"), tile_deg)
    coarser = with_level.withColumn(
        "_lvl", F.explode(F.sequence(F.col("_own"), F.lit(LEVELS - 1))))
    every = _explode_tiles(coarser, F.col("_lvl"), tile_deg).drop("_lvl")

    a = every.select(*[F.col(c).alias(f"a{c}") for c in every.columns])
    b = own.select(*[F.col(c).alias(f"b{c}") for c in own.columns])
    ab = {b_: (F.col(f"a{_ZB[b_]}"), F.col(f"b{_ZB[b_]}")) for b_ in BOUNDS}
    size = _level_size(F.col("b_level"), tile_deg)
    corner_lon = F.greatest(*ab["min_lon"])
    corner_lat = F.greatest(*ab["min_lat"])
    cond = (
        (F.col("a_level") == F.col("b_level")) & (F.col("a_tx") == F.col("b_tx"))
        & (F.col("a_ty") == F.col("b_ty"))
        & ((F.col("a_own") < F.col("b_own"))
           | ((F.col("a_own") == F.col("b_own")) & (F.col("arectangle") < F.col("brectangle"))))
        & (ab["min_lon"][0] <= ab["max_lon"][1]) & (ab["min_lon"][1] <= ab["max_lon"][0])
        & (ab["min_lat"][0] <= ab["max_lat"][1]) & (ab["min_lat"][1] <= ab["max_lat"][0])
        & (tile_of(corner_lon, size) == F.col("b_tx")) & (tile_of(corner_lat, size) == F.col("b_ty"))
    )
    return a.join(b, cond).select(
        F.least("arectangle", "brectangle").alias("rect_a"),
        F.greatest("arectangle", "brectangle").alias("rect_b"),
    )
