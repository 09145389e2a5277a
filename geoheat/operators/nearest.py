"""Nearest rectangle of each location, by narrowing the candidates from coarse tiles to fine ones.

All rectangles are candidates for the coarsest tiles.  Each finer level keeps, for each tile
with locations, only the rectangles that may be nearest to one of them: those no farther
from the tile's locations than some rectangle is from all of them.  There is no greatest
distance, and no location meets every rectangle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.operators.range_join import BOUNDS, LEVEL_FACTOR, LEVELS, TILE_DEG, tile_of
from geoheat.session import checkpointed

# Bounds are compared with this much room, so that rounding never drops a nearest rectangle.
_ROOM = 1 + 1e-9


def _gap(low: Column, high: Column, axis: str) -> Column:
    """How far a coordinate is outside a rectangle's side, if it counts as ``low`` below and ``high`` above."""
    return F.greatest(F.col(f"min_{axis}") - low, F.lit(0.0), high - F.col(f"max_{axis}"))


def _length(x: Column, y: Column) -> Column:
    return F.sqrt(x * x + y * y)


def nearest_rectangles(locations: DataFrame, rectangles: DataFrame) -> DataFrame:
    """``lon, lat, rectangle, distance``: the nearest rectangle of each distinct location.

    ``rectangles`` has one row per distinct text with its bounds.  The distance is the
    straight line in degrees, 0 inside; equal ones go to the smallest text.  Without
    rectangles there are no rows.
    """
    places = {}
    for level in range(LEVELS):
        size = TILE_DEG * LEVEL_FACTOR**level
        places |= {f"x{level}": tile_of(F.col("lon"), size), f"y{level}": tile_of(F.col("lat"), size)}
    located = locations.select("lon", "lat").withColumns(places)
    boxes = [(f"first_{c}", F.min, c) for c in ("lon", "lat")] + [(f"last_{c}", F.max, c) for c in ("lon", "lat")]
    tiles = checkpointed(located.groupBy(*places).agg(*[f(c).alias(name) for name, f, c in boxes]), "tiles")
    candidates = None
    for level in reversed(range(LEVELS)):
        own, above = [f"x{level}", f"y{level}"], [f"x{level + 1}", f"y{level + 1}"]
        level_tiles = tiles.groupBy(*own, *(above if candidates is not None else [])).agg(
            *[f(name).alias(name) for name, f, _ in boxes])
        if candidates is None:  # at most 13 by 13 tiles, as coordinates are clamped
            met = rectangles.crossJoin(F.broadcast(level_tiles))
        else:
            met = level_tiles.join(candidates, above)
        ends = {c: (F.col(f"first_{c}"), F.col(f"last_{c}")) for c in ("lon", "lat")}
        least = _length(*[_gap(last, first, c) for c, (first, last) in ends.items()])
        most = _length(*[_gap(first, last, c) for c, (first, last) in ends.items()])
        met = met.select(*own, "rectangle", *BOUNDS, least.alias("least"), most.alias("most"))
        met = checkpointed(met, "rectangles-near-tiles")
        reach = met.groupBy(*own).agg((F.min("most") * _ROOM).alias("reach"))
        candidates = met.join(reach, own).where("least <= reach").select(*own, "rectangle", *BOUNDS)
    distance = _length(_gap(F.col("lon"), F.col("lon"), "lon"), _gap(F.col("lat"), F.col("lat"), "lat"))
    return (
        located.select("lon", "lat", "x0", "y0").join(candidates, ["x0", "y0"])
        .groupBy("lon", "lat").agg(F.min(F.struct(distance.alias("distance"), "rectangle")).alias("nearest"))
        .select("lon", "lat", "nearest.rectangle", "nearest.distance")
    )
