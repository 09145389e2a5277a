"""How pickups change over time: revised rankings, trends, surges and the balance of a day.

Every job scans and parses the trip lines once and counts them per grid square and
period; what follows works on those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoheat.functions.grid import DEFAULT_GRID, Grid, cell_index
from geoheat.functions.parsing import with_point_and_time
from geoheat.operators.cube import space_time_cube
from geoheat.operators.scoring import score_cells
from geoheat.operators.validation import valid_points_and_times
from geoheat.plans.hot_cells import DEFAULT_TOP_K, pickup_points, ranked_cube, with_month
from geoheat.session import checkpointed

#: The spatial window alone: all times are one step.
SQUARES = Grid(min_z=1, max_z=1)
#: Weeks before a day that its usual level is taken from.
USUAL_WEEKS = 8
#: A day is a surge when it exceeds its usual level by more than so many deviations.
SURGE_ABOVE = 4.0


def square_hourly_balance(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Pickups, dropoffs and ``net`` = dropoffs - pickups per grid square and hour of day.

    Free taxis gather where ``net`` is positive.  A line's pickup and dropoff are judged
    separately, so a line may count as both, one or neither.
    """
    columns = ("pickup_point", "pickup_datetime", "dropoff_point", "dropoff_datetime")
    rows = with_point_and_time(trips.select(*columns), *columns[:2], "plon", "plat", "pts")
    rows = with_point_and_time(rows, *columns[2:], "dlon", "dlat", "dts")
    bounds = grid.bounds()

    def event(side: str, dropoff: int):
        return F.struct(
            cell_index(F.col(f"{side}lon"), bounds.cell_deg).alias("x"),
            cell_index(F.col(f"{side}lat"), bounds.cell_deg).alias("y"),
            F.hour(f"{side}ts").alias("hour"), F.lit(dropoff).alias("dropoff"),
        )

    events = rows.select(F.inline(F.array(event("p", 0), event("d", 1)))).where(
        F.col("x").between(bounds.min_x, bounds.max_x) & F.col("y").between(bounds.min_y, bounds.max_y)
        & F.col("hour").isNotNull()
    )
    counts = events.groupBy("x", "y", "hour").agg(
        F.count_if(F.col("dropoff") == 0).alias("pickups"), F.count_if(F.col("dropoff") == 1).alias("dropoffs")
    )
    return counts.select(
        F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"), "hour", "pickups", "dropoffs",
        (F.col("dropoffs") - F.col("pickups")).alias("net"),
    )


def pickup_surge_days(trips: DataFrame, above: float = SURGE_ABOVE) -> DataFrame:
    """Days on which a grid square had far more pickups than on that weekday before.

    ``expected`` is the mean of the same weekday in the eight weeks before, days without
    pickups as 0, and ``excess = (pickups - expected) / sqrt(max(expected, 1))``.  Days less
    than eight weeks after the first pickup are not judged.
    """
    days = pickup_points(trips).withColumn("pickup_date", F.to_date("pickup_ts"))
    daily = checkpointed(space_time_cube(days, SQUARES.bounds(), ["pickup_date"], ts=None), "square-days")
    day = F.unix_date("pickup_date")
    before = (
        Window.partitionBy("x", "y", "weekday").orderBy("day").rangeBetween(-7 * USUAL_WEEKS, -7)
    )
    expected = F.coalesce(F.sum("point_count").over(before), F.lit(0)) / F.lit(float(USUAL_WEEKS))
    excess = (F.col("pickups") - F.col("expected")) / F.sqrt(F.greatest("expected", F.lit(1.0)))
    first = daily.agg(F.min(day).alias("first")).select("first").scalar()
    return (
        daily.withColumns({"day": day, "weekday": F.pmod(day, F.lit(7))})
        .select("x", "y", "pickup_date", "day", F.col("point_count").alias("pickups"), expected.alias("expected"))
        .withColumn("excess", excess)
        .where((F.col("excess") > above) & (F.col("day") >= first + 7 * USUAL_WEEKS))
        .drop("day")
    )


def hot_cell_revision_report(trips: DataFrame, grid: Grid = DEFAULT_GRID, k: int = DEFAULT_TOP_K) -> DataFrame:
    """How far each month's hottest cells changed after they were first published.

    The first list is made from the lines received before the first day of the second month
    after it, the final one from all lines.  ``kept_cells`` are in both, whatever their ranks.
    """
    points = with_month(valid_points_and_times(trips, keep=["received_at"]))
    in_time = F.coalesce(F.col("received_at") < F.add_months("month", 2).cast("timestamp_ntz"), F.lit(False))
    parts = space_time_cube(points.withColumn("in_time", in_time), grid.bounds(), ["month", "in_time"])
    lists = F.when(F.col("in_time"), F.array(F.lit("first"), F.lit("final"))).otherwise(F.array(F.lit("final")))
    cube = (
        parts.withColumn("list", F.explode(lists))
        .groupBy("list", "month", "x", "y", "z")
        .agg(F.sum("point_count").alias("point_count"))
    )
    listed = ranked_cube(cube, ["list", "month"], grid, k).groupBy("month", "x", "y", "z").agg(
        F.count_if(F.col("list") == "first").alias("first"), F.count_if(F.col("list") == "final").alias("final")
    )
    report = listed.groupBy("month").agg(
        F.sum("first").cast("int").alias("first_cells"), F.sum("final").cast("int").alias("final_cells"),
        F.sum(F.col("first") * F.col("final")).cast("int").alias("kept_cells"),
    )
    either = F.col("first_cells") + F.col("final_cells") - F.col("kept_cells")
    return report.withColumn("jaccard", F.col("kept_cells") / either)


def emerging_hot_squares(trips: DataFrame) -> DataFrame:
    """The trend of each grid square's monthly Gi* score, by the Mann-Kendall test.

    ``trend_s`` counts pairs of months whose later score is higher, less those whose later
    score is lower; ``trend_z`` is its deviation from no trend, corrected for ties.  Every
    square of the window is scored in every month with a pickup, empty squares too.
    """
    grid, bounds = SQUARES, SQUARES.bounds()
    cube = checkpointed(space_time_cube(with_month(pickup_points(trips)), bounds, ["month"], ts=None), "monthly-squares")
    along = lambda low, high: F.explode(F.sequence(F.lit(low), F.lit(high)))
    squares = (
        cube.select("month").distinct()
        .withColumn("x", along(grid.min_x, grid.max_x))
        .withColumn("y", along(grid.min_y, grid.max_y))
        .select("month", "x", "y", F.lit(1).alias("z"), F.lit(0).cast("bigint").alias("point_count"))
    )
    every = cube.union(squares).groupBy("month", "x", "y", "z").agg(F.sum("point_count").alias("point_count"))
    scored = score_cells(every, bounds, ["month"])

    # One score for each month, so the lists stay short.
    series = scored.groupBy("x", "y").agg(F.array_sort(F.collect_list(F.struct("month", "z_score"))).alias("s"))
    series = series.select(
        "x", "y", F.size("s").alias("months"), F.element_at("s", -1)["z_score"].alias("latest_score"),
        F.transform("s", lambda v: F.round(v["z_score"], 9)).alias("scores"),
    )
    total = lambda values, start: F.aggregate(values, start, lambda a, b: a + b)
    zero = F.lit(0).cast("bigint")
    rises = lambda v, i: total(
        F.transform(F.slice("scores", i + 2, F.col("months")), lambda later: F.signum(later - v).cast("bigint")), zero
    )
    ties = lambda v: F.size(F.filter("scores", lambda other: other == v)).cast("bigint")
    tied = total(F.transform("scores", lambda v: (ties(v) - 1) * (2 * ties(v) + 5)), zero)
    m, s = F.col("months").cast("bigint"), F.col("trend_s")
    series = series.withColumns({
        "trend_s": total(F.transform("scores", rises), zero),
        "variance": (m * (m - 1) * (2 * m + 5) - tied) / F.lit(18.0),
    })
    trend_z = F.when((s == 0) | (F.col("variance") == 0), 0.0).otherwise((s - F.signum(s)) / F.sqrt("variance"))
    return series.select("x", "y", "months", "trend_s", trend_z.alias("trend_z"), "latest_score")
