"""Hot-zone analyses: how many points fall in each query rectangle.

A rectangle's identity is its raw text, so ``0,0,2,2`` and ``0.0,0,2,2`` are
different zones and sort as text.  A text listed k times counts each point k
times, repeated trip lines each count, and a point counts in every rectangle
that contains it.  The join itself is the tiled equi-join of
:mod:`geoheat.operators.range_join`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoheat.operators.components import connected_components
from geoheat.operators.range_join import (
    BOUNDS,
    ZoneIndex,
    fold_zones,
    intersecting_pairs,
    zone_point_counts,
    zone_point_counts_bounded,
)
from geoheat.operators.ranking import top_k, with_positions
from geoheat.operators.validation import (
    ZONE_INVERTED,
    ZONE_OK,
    usable_zones,
    valid_points,
    valid_points_and_times,
    with_point,
    zone_bounds,
)
from geoheat.operators.versions import latest_rows
from geoheat.plans.hot_cells import hot_cell_analysis, with_month


def zone_shapes(zones: DataFrame) -> DataFrame:
    """Rectangle lines that can hold points: ``rectangle`` and its four bounds, one row per line."""
    return usable_zones(zones, keep=()).select("rectangle", *BOUNDS)


def hot_zone_counts(trips: DataFrame | None, zones: DataFrame, keys: Sequence[str] = (),
                    point_col: str = "pickup_point", points: DataFrame | None = None) -> DataFrame:
    """``keys, rectangle, no_of_points`` for every rectangle text holding at least one point."""
    pts = points if points is not None else valid_points(trips, point_col, keep=())
    return zone_point_counts(pts, zone_shapes(zones), keys)


def positioned(counts: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add ``pos``, the 1-based place in ascending byte order of the rectangle text.

    ``max_rows`` bounds the result (at most one row per distinct rectangle text).
    """
    return with_positions(counts, [F.asc("rectangle")], "pos", max_rows).select(
        "pos", "rectangle", "no_of_points")


def counted_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Points (``lon, lat``) per rectangle text that holds any: ``pos, rectangle, no_of_points``."""
    counts, texts = zone_point_counts_bounded(points, zone_shapes(zones))
    return positioned(counts, texts)


def hot_zone_analysis(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per rectangle text: ``pos, rectangle, no_of_points``, zones without points absent.

    Trip times are not read; malformed points and rectangles are left out.
    """
    return counted_zones(valid_points(trips, keep=()), zones)


def hot_zone_analysis_all_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Like :func:`hot_zone_analysis` but listing every valid rectangle text, empty ones with 0."""
    texts = zone_bounds(zones, keep=()).where(F.col("status").isin(ZONE_OK, ZONE_INVERTED)) \
        .select("rectangle").distinct()
    counts, _ = zone_point_counts_bounded(valid_points(trips, keep=()), zone_shapes(zones))
    every = texts.join(counts, "rectangle", "left").select(
        "rectangle", F.coalesce(F.col("no_of_points"), F.lit(0)).cast("bigint").alias("no_of_points"))
    return positioned(every)


def dropoff_hot_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Hot zones counted on dropoff points instead of pickup points."""
    return counted_zones(valid_points(trips, "dropoff_point", keep=()), zones)


def hot_zones_current_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Hot zones over the current version of each trip, so resent and amended trips count once."""
    current = latest_rows(trips.select("trip_id", "file_id", "line_no", "received_at", "pickup_point"))
    return counted_zones(valid_points(current, keep=()), zones)


def hot_zones_per_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``month, rectangle, no_of_points`` over pickups with a valid point and time."""
    points = with_month(valid_points_and_times(trips, keep=())).select("month", "lon", "lat")
    return hot_zone_counts(trips, zones, ["month"], points=points).select("month", "rectangle", "no_of_points")


def zone_daily_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``rectangle, z, no_of_points`` with z the day of month of the pickup (months fold)."""
    points = valid_points_and_times(trips, keep=()).select(
        F.dayofmonth("pickup_ts").cast("int").alias("z"), "lon", "lat")
    return hot_zone_counts(trips, zones, ["z"], points=points).select("rectangle", "z", "no_of_points")


def zone_hour_of_day_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``rectangle, hour, no_of_points``: each rectangle's pickups by hour of day (0..23, days fold)."""
    points = valid_points_and_times(trips, keep=()).select(
        F.hour("pickup_ts").cast("int").alias("hour"), "lon", "lat")
    return hot_zone_counts(trips, zones, ["hour"], points=points).select("rectangle", "hour", "no_of_points")


def top_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rectangles with the most points, ties in ascending text order: ``rank, rectangle, no_of_points``."""
    counts = hot_zone_counts(trips, zones)
    return top_k(counts, [F.desc("no_of_points"), F.asc("rectangle")], k).select(
        "rank", "rectangle", "no_of_points")


def zone_point_pairs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every (rectangle line, trip line) pair with the pickup point inside the rectangle."""
    points = valid_points(trips, "pickup_point")
    index = ZoneIndex.build(usable_zones(zones, keep=("zone_line",)).select("zone_line", "rectangle", *BOUNDS))
    return index.match(points).select("zone_line", "rectangle", "trip_id", "file_id", "line_no", "lon", "lat")


def zone_od_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Origin-destination counts between rectangle texts: ``origin, destination, trips``.

    Each trip line pairs every rectangle holding its pickup with every
    rectangle holding its dropoff; all (line, origin line, destination line)
    triples count.  The count is factored through the pickup location: first
    each line's dropoff is matched and counted per (pickup location,
    destination), then only those distinct locations are matched to origins.
    A pickup point shared by many lines (a stand, a failed fix) is therefore
    matched to its origins once instead of once per line and destination.
    """
    df = with_point(trips.select("pickup_point", "dropoff_point"), "pickup_point", "plon", "plat")
    df = with_point(df, "dropoff_point", "dlon", "dlat").where(
        F.col("plon").isNotNull() & F.col("dlon").isNotNull()).select("plon", "plat", "dlon", "dlat")
    folded = fold_zones(zone_shapes(zones))
    index = ZoneIndex.build(folded.select("_zid", "_mult", *BOUNDS))
    by_pickup = (
        index.match(df, "dlon", "dlat")
        .groupBy("plon", "plat", F.col("_zid").alias("_dzid"))
        .agg(F.sum("_mult").alias("_dn"))
    )
    flows = (
        index.match(by_pickup, "plon", "plat")
        .groupBy(F.col("_zid").alias("_ozid"), "_dzid")
        .agg(F.sum(F.col("_dn") * F.col("_mult")).cast("bigint").alias("trips"))
    )
    texts = folded.select("_zid", "rectangle")
    return (
        flows.join(texts.select(F.col("_zid").alias("_ozid"), F.col("rectangle").alias("origin")), "_ozid")
        .join(texts.select(F.col("_zid").alias("_dzid"), F.col("rectangle").alias("destination")), "_dzid")
        .select("origin", "destination", "trips")
    )


def zone_texts(zones: DataFrame) -> DataFrame:
    """Distinct rectangle texts with status ``ok`` and their bounds."""
    return zone_shapes(zones).distinct()


def intersecting_zone_pairs(zones: DataFrame) -> DataFrame:
    """Unordered pairs of different rectangle texts whose closed areas meet: ``rect_a < rect_b``."""
    return intersecting_pairs(zone_texts(zones))


def zone_overlap_groups(zones: DataFrame) -> DataFrame:
    """Connected groups of overlapping rectangles: ``rectangle, group_id, group_size``.

    ``group_id`` is the smallest text of the group in byte order.
    """
    texts = zone_texts(zones)
    edges = intersecting_pairs(texts).select(F.col("rect_a").alias("src"), F.col("rect_b").alias("dst"))
    labels = connected_components(texts.select(F.col("rectangle").alias("node")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("rectangle"), F.col("component").alias("group_id"), "group_size")


def duplicate_zone_report(zones: DataFrame) -> DataFrame:
    """Bounds listed on more than one line, by exact text or another spelling.

    ``lines`` counts the rows, ``texts`` the distinct spellings, ``first_line``
    the smallest line number.
    """
    valid = zone_bounds(zones).where(F.col("status").isin(ZONE_OK, ZONE_INVERTED))
    return (
        valid.groupBy(*BOUNDS)
        .agg(F.count(F.lit(1)).alias("lines"),
             F.countDistinct("rectangle").alias("texts"),
             F.min("zone_line").alias("first_line"))
        .where(F.col("lines") > 1)
    )


def monthly_zone_rank_changes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each rectangle's monthly rank by count and its change from the previous calendar month.

    Equal counts share a rank.  A month's rows are ranked within that month
    only, a group bounded by the number of rectangles.
    """
    monthly = hot_zones_per_month(trips, zones)
    ranked = monthly.withColumn(
        "rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("no_of_points"))).cast("int"))
    prev = ranked.select(
        F.add_months("month", 1).alias("month"), "rectangle", F.col("rank").alias("prev_rank"))
    return ranked.join(prev, ["month", "rectangle"], "left").select(
        "month", "rectangle", "no_of_points", "rank", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def zones_around_hot_cells(trips: DataFrame, zones: DataFrame, k: int = 50) -> DataFrame:
    """For each of the ``k`` hottest cells, the rectangles containing the cell's whole square.

    The hot cells are at most ``k`` rows, so they are broadcast and tested against
    every rectangle text with a plain containment condition.
    """
    hot = hot_cell_analysis(trips, k=k).select("rank", "x", "y", "z")
    texts = zone_texts(zones)
    x0, x1 = F.col("x") * F.lit(0.01), (F.col("x") + 1) * F.lit(0.01)
    y0, y1 = F.col("y") * F.lit(0.01), (F.col("y") + 1) * F.lit(0.01)
    cond = (
        (F.col("min_lon") <= x0) & (x1 <= F.col("max_lon"))
        & (F.col("min_lat") <= y0) & (y1 <= F.col("max_lat"))
    )
    return texts.join(F.broadcast(hot), cond).select("rank", "x", "y", "z", "rectangle")


def approx_hot_zones_sampled(trips: DataFrame, zones: DataFrame, fraction: float = 0.1,
                             seed: int = 17) -> DataFrame:
    """Hot-zone counts estimated from a Bernoulli sample of trip lines, scaled by ``1 / fraction``.

    Returns ``rectangle, sampled_pairs, estimated_points``.  The sample is drawn
    per task, so the scan itself is the only full pass.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = trips.select("pickup_point").sample(fraction=fraction, seed=seed)
    counts = hot_zone_counts(sample, zones)
    return counts.select(
        "rectangle",
        F.col("no_of_points").alias("sampled_pairs"),
        F.round(F.col("no_of_points") / F.lit(fraction)).cast("bigint").alias("estimated_points"),
    )
