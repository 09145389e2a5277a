"""What zones cover and miss: nearest rectangles of uncovered pickups, zones of any shape, and a choice of few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.operators.nearest import nearest_rectangles
from geoheat.operators.polygons import polygon_points
from geoheat.operators.range_join import BOUNDS, ZoneIndex
from geoheat.operators.ranking import with_positions
from geoheat.operators.validation import valid_points
from geoheat.plans.hot_zones import zone_texts
from geoheat.session import checkpointed


def nearest_zone_for_unzoned_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every pickup outside all rectangles with its nearest rectangle and the distance in degrees.

    Equal distances go to the smallest rectangle text; without a usable rectangle both are
    NULL.  Each location is searched for once, however many trips began there.
    """
    points = valid_points(trips)
    texts = zone_texts(zones)
    located = checkpointed(points.select("lon", "lat").distinct(), "pickup-locations")
    held = ZoneIndex.build(texts.select(*BOUNDS).distinct()).match(located)
    outside = checkpointed(located.join(held, ["lon", "lat"], "left_anti"), "unzoned-locations")
    nearest = nearest_rectangles(outside, texts)
    found = checkpointed(outside.join(nearest, ["lon", "lat"], "left"), "nearest-rectangles")
    return points.join(found, ["lon", "lat"]).select(
        "trip_id", "file_id", "line_no", "lon", "lat", "rectangle", "distance")


def hot_polygon_analysis(trips: DataFrame, polygons: DataFrame) -> DataFrame:
    """Pickups inside each polygon: ``polygon, no_of_points``, those without pickups absent.

    Polygons are as in :func:`geoheat.operators.polygons.polygon_points`.  Pickups are first
    counted by location, and a polygon listed k times counts each k times.
    """
    located = valid_points(trips, keep=()).groupBy("lon", "lat").agg(F.count("*").alias("n"))
    return polygon_points(located, polygons).groupBy("polygon").agg(F.sum("n").alias("no_of_points"))


def zone_cover_selection(trips: DataFrame, zones: DataFrame, k: int = 50, max_side: float = 0.02) -> DataFrame:
    """Choose ``k`` small rectangles one by one, each holding the most pickups that none before it holds.

    Returns ``pick, rectangle, new_points, covered_points``; equal gains go to the smallest
    text.  Pickups are first added up by the set of rectangles that hold them, so a choice
    costs the number of such sets, whatever the number of pickups.
    """
    spark = trips.sparkSession
    side = lambda low, high: F.round(F.col(high) - F.col(low), 9) <= max_side
    small = zone_texts(zones).where(side("min_lon", "max_lon") & side("min_lat", "max_lat"))
    small = checkpointed(with_positions(small, [F.asc("rectangle")], "place"), "small-rectangles")
    located = valid_points(trips, keep=()).groupBy("lon", "lat").agg(F.count("*").alias("n"))
    held = ZoneIndex.build(small.select("place", *BOUNDS)).match(located)
    holders = held.groupBy("lon", "lat", "n").agg(F.sort_array(F.collect_set("place")).alias("holders"))
    sets = checkpointed(holders.groupBy("holders").agg(F.sum("n").alias("n")), "rectangle-sets")
    picks, covered = [], 0
    while len(picks) < k:
        chosen = F.array(*[F.lit(place) for _, place, _, _ in picks]).cast("array<bigint>")
        open_sets = sets.where(~F.arrays_overlap(F.col("holders").cast("array<bigint>"), chosen))
        gains = open_sets.select(F.explode("holders").alias("place"), "n").groupBy("place").agg(F.sum("n").alias("gain"))
        best = gains.agg(F.max(F.struct("gain", (-F.col("place")).alias("place")))).first()[0]
        if best is None:
            break
        covered += best.gain
        picks.append((len(picks) + 1, -best.place, best.gain, covered))
    chosen = spark.createDataFrame(picks, "pick INT, place BIGINT, new_points BIGINT, covered_points BIGINT")
    return small.join(F.broadcast(chosen), "place").select("pick", "rectangle", "new_points", "covered_points")
