"""Points in polygons with holes, as an equi-join on tiles.

A polygon is a list of rings (outline and holes), each a closed or open list of corners.  A
point is inside when a ray from it crosses the rings an odd number of times, or when it lies
on an edge.  Polygons are cut into tiles like rectangles are.  A tile that no edge meets is
inside or outside as a whole, so only points in the tiles along the edges are tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.operators.range_join import LEVEL_FACTOR, TILE_CLAMP_DEG, TILE_DEG, ZoneIndex, contains
from geoheat.session import checkpointed

#: A point this close to an edge, in degrees, lies on it.
ON_EDGE = 1e-9
#: Tiles that a polygon's box spans at most; more tiles leave fewer points to test.
TILES_PER_POLYGON = 256


def _edges(rings: Column) -> Column:
    """All edges (ax, ay, bx, by) of the rings; a ring's last corner joins its first."""
    def of_ring(ring: Column) -> Column:
        following = F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))
        return F.zip_with(ring, following, lambda a, b: F.struct(
            a["lon"].alias("ax"), a["lat"].alias("ay"), b["lon"].alias("bx"), b["lat"].alias("by")))
    return F.flatten(F.transform(rings, of_ring))


def _near(edge: Column, x: Column, y: Column) -> Column:
    """True where a point is within ``ON_EDGE`` of an edge."""
    dx, dy = edge["bx"] - edge["ax"], edge["by"] - edge["ay"]
    length = dx * dx + dy * dy
    along = F.when(length > 0, ((x - edge["ax"]) * dx + (y - edge["ay"]) * dy) / length).otherwise(F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    px, py = x - edge["ax"] - along * dx, y - edge["ay"] - along * dy
    return px * px + py * py <= ON_EDGE * ON_EDGE


def _crosses(edge: Column, x: Column, y: Column) -> Column:
    """True where a ray from the point to greater longitudes crosses an edge."""
    above = (edge["ay"] > y) != (edge["by"] > y)
    return above & (x < edge["ax"] + (y - edge["ay"]) * (edge["bx"] - edge["ax"]) / (edge["by"] - edge["ay"]))


def covers(edges: Column, x: Column, y: Column) -> Column:
    """True where a point is inside the polygon with these edges, or on one of them."""
    crossed = F.size(F.filter(edges, lambda e: _crosses(e, x, y))) % 2 == 1
    return crossed | F.exists(edges, lambda e: _near(e, x, y))


def _meets_tile(edge: Column, low_x: Column, low_y: Column, size: Column) -> Column:
    """True where an edge may touch a tile: their boxes meet and the tile isn't on one side of the edge's line."""
    room = F.lit(2 * ON_EDGE)
    high_x, high_y = low_x + size + room, low_y + size + room
    low_x, low_y = low_x - room, low_y - room
    boxes = (
        (F.least(edge["ax"], edge["bx"]) <= high_x) & (F.greatest(edge["ax"], edge["bx"]) >= low_x)
        & (F.least(edge["ay"], edge["by"]) <= high_y) & (F.greatest(edge["ay"], edge["by"]) >= low_y)
    )
    side = [(edge["bx"] - edge["ax"]) * (y - edge["ay"]) - (edge["by"] - edge["ay"]) * (x - edge["ax"])
            for x in (low_x, high_x) for y in (low_y, high_y)]
    return boxes & (F.least(*side) <= 0) & (F.greatest(*side) >= 0)


def _tells(edge: Column, low_x: Column, low_y: Column, size: Column) -> Column:
    """True where an edge may touch a tile or be crossed by a ray from one of its points."""
    room = F.lit(2 * ON_EDGE)
    at_clamp = F.greatest(F.abs(low_x), F.abs(low_y)) + size >= TILE_CLAMP_DEG  # holds points from beyond it
    return at_clamp | (
        (F.greatest(edge["ax"], edge["bx"]) >= low_x - room) & (F.greatest(edge["ay"], edge["by"]) >= low_y - room)
        & (F.least(edge["ay"], edge["by"]) <= low_y + size + room)
    )


def polygon_points(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Every (point row, polygon row) pair with the point inside: the points' columns and ``polygon``.

    ``points`` have ``lon`` and ``lat``; ``polygons`` an identity ``polygon`` and ``rings``
    (array of arrays of struct<lon, lat>).  Rings must not cross; a hole lies inside its
    outline.  Polygons without corners contain nothing.
    """
    edged = polygons.select("polygon", _edges(F.col("rings")).alias("edges")).where(F.size("edges") > 0)
    ends = {"lon": ("ax", F.array_min, F.array_max), "lat": ("ay", F.array_min, F.array_max)}
    for axis, (name, least, most) in ends.items():
        corners = F.col(f"edges.{name}")
        edged = edged.withColumns({
            f"min_{axis}": least(corners) - 2 * ON_EDGE, f"max_{axis}": most(corners) + 2 * ON_EDGE})
    edged = checkpointed(edged, "polygon-edges")
    # Few polygons may have many tiles, so they are spread over all cores.
    spread = edged.repartition(2 * points.sparkSession.sparkContext.defaultParallelism)
    index = ZoneIndex.build(spread, TILE_DEG / 4, TILES_PER_POLYGON)
    size = F.lit(index.tile_deg) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("_level"))
    low_x, low_y = F.col("_tx") * size, F.col("_ty") * size
    tiles = index.tiles.withColumns({
        "near": F.filter("edges", lambda e: _meets_tile(e, low_x, low_y, size)),
        "middle": covers(F.col("edges"), low_x + size / 2, low_y + size / 2),
    })
    # Far from all edges the tile's middle speaks for all its points.
    tiles = tiles.where((F.size("near") > 0) | F.col("middle"))
    bounds = [c for c in tiles.columns if c.startswith("_z_")]
    telling = F.filter("edges", lambda e: _tells(e, low_x, low_y, size))
    tiles = tiles.select("_level", "_tx", "_ty", "polygon", *bounds, F.when(F.size("near") > 0, telling).alias("edges"))
    tiles = checkpointed(tiles, "polygon-tiles")
    inside = F.col("edges").isNull() | covers(F.col("edges"), F.col("lon"), F.col("lat"))
    side = F.broadcast(tiles) if index.broadcast else tiles
    near = index.point_tiles(points, "lon", "lat").join(side, ["_level", "_tx", "_ty"])
    return near.where(contains(F.col("lon"), F.col("lat")) & inside).select(*points.columns, "polygon")
