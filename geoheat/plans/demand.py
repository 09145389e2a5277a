"""How demand is spread: shared rides, load, adaptive squares, clustering and corrected significance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from geoheat.functions.grid import DEFAULT_GRID, Grid, cell_index, in_squares
from geoheat.functions.parsing import with_point, with_point_and_time, with_time
from geoheat.operators.validation import valid_points, valid_points_and_times
from geoheat.operators.versions import latest_rows
from geoheat.plans.hot_cells import full_grid_scores
from geoheat.session import checkpointed

#: Trips that may share a taxi: seconds between pickups, degrees between pickups and between dropoffs.
SHARE_SECONDS = 600
SHARE_PICKUP = 0.005
SHARE_DROPOFF = 0.01
#: Pickups that a square holds at most before it is split, and the deepest level.
SQUARE_LIMIT = 1000
DEEPEST_LEVEL = 14
#: Side of the first square, in grid cells.
FIRST_SIDE = 128
#: Largest neighbourhood radius compared, in grid cells.
MAX_RADIUS = 20
#: Levels of confidence, in percent, strictest first.
CONFIDENCE = (99, 95, 90)


def shareable_trip_pairs(trips: DataFrame, seconds: int = SHARE_SECONDS, pickup: float = SHARE_PICKUP,
                         dropoff: float = SHARE_DROPOFF, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Pairs of current trips close in pickup time and at both ends: ``trip_a < trip_b`` and how close.

    Each trip lies in one block of time, pickup and dropoff place, and is offered to every
    block within reach of it and not before it.  Trips from one busy stand are thus told
    apart by time and by where they go, and each pair meets once.  Blocks are several times
    wider than the reach, so that few trips are offered to more than one.
    """
    current = latest_rows(trips.select(
        "trip_id", "file_id", "line_no", "received_at", "pickup_datetime", "pickup_point", "dropoff_point"))
    typed = with_point(with_point_and_time(current, "pickup_point", "pickup_datetime"), "dropoff_point", "to_lon", "to_lat")
    typed = typed.where(F.col("lon").isNotNull() & F.col("pickup_ts").isNotNull() & F.col("to_lon").isNotNull())
    start = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("pickup_ts")).alias("start")
    typed = typed.where(in_squares("lon", "lat", grid)).select("trip_id", start, "lon", "lat", "to_lon", "to_lat")
    typed = checkpointed(typed, "current-trips")
    room = 1e-8
    reach = {"start": (seconds, 4 * seconds), "lon": (pickup + room, 10 * pickup), "lat": (pickup + room, 10 * pickup),
             "to_lon": (dropoff + room, 10 * dropoff), "to_lat": (dropoff + room, 10 * dropoff)}
    blocks = [f"{c}_block" for c in reach]
    # Doubles beyond a BIGINT give the end of its range, where blocks simply hold more.
    block = lambda value, size: F.floor(value / size)
    own = typed.select(
        F.struct("*").alias("a"), *[block(F.col(c), size).alias(b) for b, (c, (_, size)) in zip(blocks, reach.items(), strict=True)])
    offered = typed.select(F.struct("*").alias("b"))
    for name, (c, (far, size)) in zip(blocks, reach.items(), strict=True):
        low, high = block(F.col(f"b.{c}") - (0 if c == "start" else far), size), block(F.col(f"b.{c}") + far, size)
        offered = offered.withColumn(name, F.explode(F.sequence(low, high)))
    apart = lambda x, y: F.round(F.hypot(F.col(f"a.{x}") - F.col(f"b.{x}"), F.col(f"a.{y}") - F.col(f"b.{y}")), 9)
    return (
        own.join(offered, blocks)
        .where("a.trip_id != b.trip_id and (b.start < a.start or (b.start = a.start and b.trip_id < a.trip_id))")
        .select(
            F.least("a.trip_id", "b.trip_id").alias("trip_a"), F.greatest("a.trip_id", "b.trip_id").alias("trip_b"),
            F.abs(F.col("a.start") - F.col("b.start")).alias("seconds_apart"),
            apart("lon", "lat").alias("pickup_distance"), apart("to_lon", "to_lat").alias("dropoff_distance"),
        )
        .where((F.col("seconds_apart") <= seconds) & (F.col("pickup_distance") <= pickup)
               & (F.col("dropoff_distance") <= dropoff))
    )


def square_peak_load(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per grid square: its current trips, the most under way at once, and since when.

    A trip counts from its pickup up to its dropoff, in the square of its pickup.  Starts
    and ends are summed by second, then by day.  The load at the start of each day comes
    from the daily sums, so each day of a busy square is worked out on its own.
    """
    current = latest_rows(trips.select(
        "trip_id", "file_id", "line_no", "received_at", "pickup_datetime", "dropoff_datetime", "pickup_point"))
    typed = with_time(with_point_and_time(current, "pickup_point", "pickup_datetime"), "dropoff_datetime", "dropoff_ts")
    typed = typed.where(F.col("lon").isNotNull() & (F.col("pickup_ts") < F.col("dropoff_ts")) & in_squares("lon", "lat", grid))
    square = [cell_index(F.col(c), grid.cell_deg).cast("int").alias(n) for c, n in (("lon", "x"), ("lat", "y"))]
    change = lambda at, step, starts: F.struct(
        F.col(at).alias("at"), F.lit(step).alias("step"), F.lit(starts).alias("starts"))
    events = typed.select(*square, F.inline(F.array(change("pickup_ts", 1, 1), change("dropoff_ts", -1, 0))))
    moments = events.groupBy("x", "y", "at").agg(F.sum("step").alias("step"), F.sum("starts").alias("starts"))
    moments = checkpointed(moments.withColumn("day", F.to_date("at")), "load-changes")
    earlier = Window.partitionBy("x", "y").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("x", "y", "day").agg(F.sum("step").alias("step"))
    days = days.select("x", "y", "day", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("before"))
    load = F.sum("step").over(Window.partitionBy("x", "y", "day").orderBy("at"))
    loads = moments.withColumn("load", load).join(days, ["x", "y", "day"])
    return (
        loads.withColumn("load", F.col("load") + F.col("before")).groupBy("x", "y")
        .agg(F.sum("starts").alias("trips"), F.max("load").alias("peak_trips"),
             F.min_by("at", F.struct(-F.col("load"), F.col("at"))).alias("peak_from"))
    )


def equal_demand_squares(trips: DataFrame, limit: int = SQUARE_LIMIT, deepest: int = DEEPEST_LEVEL,
                         grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Squares that cover the window, split until each holds at most ``limit`` pickups: ``level, col, line, pickups``.

    Pickups are counted once in the smallest squares; those counts add up to the ones of
    every level.  A square exists exactly when the one around it holds too many.
    """
    width, height = grid.max_x - grid.min_x + 1, grid.max_y - grid.min_y + 1
    u = F.col("lon") / F.lit(grid.cell_deg) - grid.min_x
    v = F.col("lat") / F.lit(grid.cell_deg) - grid.min_y
    side = FIRST_SIDE / 2**deepest
    smallest = (
        valid_points(trips, keep=()).where((u >= 0) & (u < width) & (v >= 0) & (v < height))
        .groupBy(F.floor(u / side).cast("int").alias("col"), F.floor(v / side).cast("int").alias("line"))
        .agg(F.count("*").alias("pickups"))
    )
    each = F.explode(F.sequence(F.lit(0), F.lit(deepest)))
    coarser = lambda c: F.expr(f"shiftright({c}, {deepest} - level)").alias(c)
    counts = smallest.withColumn("level", each).select("level", coarser("col"), coarser("line"), "pickups")
    counts = checkpointed(counts.groupBy("level", "col", "line").agg(F.sum("pickups").alias("pickups")), "square-counts")
    halves = F.array(F.lit(0), F.lit(1))
    parts = (
        counts.where((F.col("pickups") > limit) & (F.col("level") < deepest))
        .select((F.col("level") + 1).alias("level"), "line", F.explode(F.transform(halves, lambda h: 2 * F.col("col") + h)).alias("col"))
        .select("level", "col", F.explode(F.transform(halves, lambda h: 2 * F.col("line") + h)).alias("line"))
    )
    first = trips.sparkSession.range(1).select(*[F.lit(0).alias(c) for c in ("level", "col", "line")])
    wide = F.lit(float(FIRST_SIDE)) / F.pow(F.lit(2.0), F.col("level"))
    return (
        first.unionByName(parts).where((F.col("col") * wide < width) & (F.col("line") * wide < height))
        .join(counts, ["level", "col", "line"], "left")
        .select("level", "col", "line", F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"))
        .where((F.col("pickups") <= limit) | (F.col("level") == deepest))
    )


def clustering_by_distance(trips: DataFrame, max_radius: int = MAX_RADIUS, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Moran's I of pickups per square and its z-score, for neighbourhoods of radius 1 to ``max_radius``.

    Squares are compared once at their own distance; sums over distances give each radius.
    The work is bounded by the window, whatever the number of pickups.
    """
    spark = trips.sparkSession
    width, height = grid.max_x - grid.min_x + 1, grid.max_y - grid.min_y + 1
    n = width * height
    index = lambda c: cell_index(F.col(c), grid.cell_deg).cast("int")
    points = valid_points_and_times(trips, keep=()).where(in_squares("lon", "lat", grid))
    counts = points.groupBy(index("lon").alias("x"), index("lat").alias("y")).agg(F.count("*").alias("c"))
    squares = spark.range(n).select(
        (F.col("id") % width + grid.min_x).cast("int").alias("x"), F.floor(F.col("id") / width + grid.min_y).cast("int").alias("y"))
    squares = checkpointed(squares.join(counts, ["x", "y"], "left").fillna(0, "c"), "square-counts")
    mean = squares.agg(F.avg("c")).scalar()
    squares = squares.select("x", "y", (F.col("c") - mean).alias("d"))
    steps = F.explode(F.sequence(F.lit(-max_radius), F.lit(max_radius)))
    sent = squares.withColumn("dx", steps).withColumn("dy", steps).select(
        (F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"), F.col("d").alias("other"),
        F.greatest(F.abs("dx"), F.abs("dy")).alias("distance"))
    pairs = squares.join(sent, ["x", "y"]).groupBy("distance").agg(F.sum(F.col("d") * F.col("other")).alias("products"))
    radii = spark.range(1, max_radius + 1).select(F.col("id").cast("int").alias("radius"))
    span = lambda c, low, high: F.least(F.col(c) + F.col("radius"), F.lit(high)) - F.greatest(F.col(c) - F.col("radius"), F.lit(low)) + 1
    near = (span("x", grid.min_x, grid.max_x) * span("y", grid.min_y, grid.max_y) - 1).cast("double")
    sizes = squares.crossJoin(F.broadcast(radii)).groupBy("radius").agg(F.sum(near).alias("w"), F.sum(near * near).alias("k"))
    # One row per distance: at most ``max_radius`` rows.
    products = F.sum("products").over(Window.orderBy("distance")) - F.first("products").over(Window.orderBy("distance"))
    sums = pairs.select(F.col("distance").alias("radius"), products.alias("products")).where("radius > 0")
    spread = squares.agg(F.sum(F.col("d") * F.col("d"))).scalar()
    w, k, expected = F.col("w"), F.col("k"), -1 / (n - 1)
    variance = (2.0 * n * n * w - 4.0 * n * k + 3 * w * w) / ((float(n) * n - 1) * w * w) - expected**2
    scored = sums.join(sizes, "radius").where(spread > 0).withColumn("moran_i", n / w * F.col("products") / spread)
    scored = scored.withColumn("z_score", (F.col("moran_i") - expected) / F.sqrt(variance))
    best = F.row_number().over(Window.orderBy(F.desc("z_score"), "radius")) == 1
    return scored.select("radius", "moran_i", "z_score", best.alias("strongest"))


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    return pd.Series([math.erfc(abs(x) / math.sqrt(2)) for x in z], dtype=np.float64)


def hot_cold_cells_corrected(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Cells that are significantly hot or cold once the number of tests is allowed for.

    Returns ``x, y, z, z_score, confidence``: 99, 95 or 90, negative for cold cells.  Each
    level limits the share of false finds by the step-up procedure of Benjamini and Hochberg
    (1995) over all cells of the window, empty ones included; equal p-values share their fate.
    """
    scored = full_grid_scores(trips, grid).select("x", "y", "z", "z_score", _two_sided("z_score").alias("p"))
    scored = checkpointed(scored, "cell-p-values")
    ranks = scored.groupBy("p").count().select("p", F.sum("count").over(Window.orderBy("p")).alias("rank"))
    passed = lambda c: F.max(F.when(F.col("p") <= (100 - c) / 100 * F.col("rank") / grid.n_cells, F.col("p")))
    limits = ranks.agg(*[passed(c).alias(f"p{c}") for c in CONFIDENCE])
    confidence = F.coalesce(*[F.when(F.col("p") <= F.col(f"p{c}"), F.lit(c)) for c in CONFIDENCE])
    signed = F.when(F.col("z_score") < 0, -confidence).otherwise(confidence)
    return scored.join(F.broadcast(limits), how="cross").where(confidence.isNotNull()).select(
        "x", "y", "z", "z_score", signed.cast("int").alias("confidence"))
