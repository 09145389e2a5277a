"""Hot-cell analyses: Getis-Ord Gi* over the space-time cube of pickups.

Each function takes raw trip lines (the text fields of trip records, with their
identity columns when the source has them) and returns one lazy DataFrame.
The expensive part, parsing and binning every line, happens once in a single
scan stage; after the cube is built every step works on at most one row per
window cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.functions.grid import (
    DAY_OF_YEAR_GRID,
    DEFAULT_GRID,
    HOUR_OF_DAY_GRID,
    Bounds,
    Grid,
    cell_index,
    gi_star,
    in_window,
    time_step,
)
from geoheat.operators.components import connected_components
from geoheat.operators.cube import (
    bin_points,
    full_window_sums,
    grid_moments,
    neighbour_pairs,
    neighbourhood_stats,
    space_time_cube,
)
from geoheat.operators.ranking import cold_order, hot_order, top_k, top_k_per_group, with_positions
from geoheat.operators.scoring import GI_STAR, SIMPLE, UNCORRECTED, score_cells
from geoheat.operators.validation import valid_points_and_times, with_point
from geoheat.operators.versions import latest_rows
from geoheat.session import checkpointed

DEFAULT_TOP_K = 50
SIGNIFICANCE_95 = 1.96
RANKED_COLUMNS = ["rank", "x", "y", "z", "z_score"]


def pickup_points(trips: DataFrame, point_col: str = "pickup_point",
                  time_col: str = "pickup_datetime") -> DataFrame:
    """Trip lines with a valid point and time: ``trip_id, file_id, line_no, pickup_ts, lon, lat``."""
    return valid_points_and_times(trips, point_col, time_col)


def with_month(points: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    """Add ``month``: the first day of the calendar month of the pickup (DATE)."""
    return points.withColumn("month", F.trunc(F.to_date(F.col(ts)), "month"))


def point_grid_cells(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every valid pickup with its cell ``x, y`` and time step ``z``, and whether it is in the window."""
    binned = bin_points(pickup_points(trips), grid.bounds())
    return binned.select(
        "trip_id", "file_id", "line_no",
        F.col("x").try_cast("int").alias("x"), F.col("y").try_cast("int").alias("y"),
        F.col("z").cast("int").alias("z"), "in_window",
    )


def point_day_of_year_cells(trips: DataFrame) -> DataFrame:
    """Every valid pickup with its cell and day-of-year step (1..366, years fold)."""
    return point_grid_cells(trips, DAY_OF_YEAR_GRID)


def pickup_cube(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The sparse space-time cube of valid pickups: ``x, y, z, point_count``."""
    return space_time_cube(pickup_points(trips), grid.bounds())


def cube_moments(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row: ``n, occupied, total, sum_sq, mean, sd`` of the pickup cube, empty cells as zeros."""
    bounds = grid.bounds()
    moments = grid_moments(space_time_cube(pickup_points(trips), bounds), bounds.n_cells)
    return moments.withColumn("sum_sq", F.col("sum_sq").cast("bigint"))


def cube_neighbourhoods(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Occupied cells with ``point_count``, block total ``neighbour_sum`` and block size ``neighbour_cells``."""
    bounds = grid.bounds()
    return neighbourhood_stats(space_time_cube(pickup_points(trips), bounds), bounds)


def cube_neighbour_pairs(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Ordered pairs of occupied cells at most one step apart on every axis, with the neighbour's count."""
    return neighbour_pairs(space_time_cube(pickup_points(trips), grid.bounds()))


def scored_cells(points: DataFrame, grid: Grid = DEFAULT_GRID, method: str = GI_STAR) -> DataFrame:
    """Occupied window cells of a point table with their scores."""
    bounds = grid.bounds()
    return score_cells(space_time_cube(points, bounds), bounds, method=method)


def hot_cells(points: DataFrame, grid: Grid = DEFAULT_GRID, k: int = DEFAULT_TOP_K,
              method: str = GI_STAR) -> DataFrame:
    """The ``k`` highest-scoring occupied cells with ranks 1..k."""
    return top_k(scored_cells(points, grid, method), hot_order(), k).select(*RANKED_COLUMNS)


def hot_cell_analysis(trips: DataFrame, grid: Grid = DEFAULT_GRID, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The 50 hottest cells of the day-of-month grid by Gi*: ``rank, x, y, z, z_score``.

    Ties break on x descending, y ascending, z descending.  No valid point in
    the window gives no rows.
    """
    return hot_cells(pickup_points(trips), grid, k)


def hot_cells_ranked_all(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every occupied cell with its counts, S, W, Gi* and its full 1-based rank."""
    scored = scored_cells(pickup_points(trips), grid)
    return with_positions(scored, hot_order(), "rank", max_rows=grid.n_cells).select(
        "rank", "x", "y", "z", "point_count", "neighbour_sum", "neighbour_cells", "z_score")


def cold_cells(trips: DataFrame, grid: Grid = DEFAULT_GRID, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` occupied cells with the lowest Gi*, where pickups are sparse around a cell."""
    scored = scored_cells(pickup_points(trips), grid)
    return top_k(scored, cold_order(), k).select(*RANKED_COLUMNS)


def significant_hot_cells(trips: DataFrame, grid: Grid = DEFAULT_GRID,
                          threshold: float = SIGNIFICANCE_95) -> DataFrame:
    """All occupied cells with Gi* at or above ``threshold`` (1.96: the 95% level), ranked."""
    scored = scored_cells(pickup_points(trips), grid).where(F.col("z_score") >= threshold)
    return with_positions(scored, hot_order(), "rank", max_rows=grid.n_cells).select(*RANKED_COLUMNS)


def simple_z_scores(trips: DataFrame, grid: Grid = DEFAULT_GRID, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top cells by the simple block score ``(S - mean) / sd``: ``rank, x, y, z, score``."""
    scored = scored_cells(pickup_points(trips), grid, SIMPLE).withColumnRenamed("z_score", "score")
    return top_k(scored, hot_order("score"), k).select("rank", "x", "y", "z", "score")


def gi_star_uncorrected(trips: DataFrame, grid: Grid = DEFAULT_GRID, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top cells by Gi* with the block size fixed at 27: ``rank, x, y, z, score``."""
    scored = scored_cells(pickup_points(trips), grid, UNCORRECTED).withColumnRenamed("z_score", "score")
    return top_k(scored, hot_order("score"), k).select("rank", "x", "y", "z", "score")


def hot_cells_day_of_year(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Hot cells with z the day of the year (1..366), so years fold instead of months."""
    return hot_cells(pickup_points(trips), DAY_OF_YEAR_GRID, k)


def ranked_cube(cube: DataFrame, keys: Sequence[str], grid: Grid = DEFAULT_GRID,
                k: int = DEFAULT_TOP_K) -> DataFrame:
    """The top ``k`` cells of each key's cube by Gi*, ranked from 1 within the key."""
    scored = score_cells(cube, grid.bounds(), keys)
    return top_k_per_group(scored, keys, hot_order(), k).select(*keys, *RANKED_COLUMNS)


def hot_cells_by_hour(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Hot cells with z the hour of day (0..23, all days folded): where pickups cluster by time of day."""
    return hot_cells(pickup_points(trips), HOUR_OF_DAY_GRID, k)


def hot_cells_by(points: DataFrame, keys: Sequence[str], grid: Grid = DEFAULT_GRID,
                 k: int = DEFAULT_TOP_K) -> DataFrame:
    """Independent Gi* rankings per key (each key has its own cube, mean and sd)."""
    return ranked_cube(space_time_cube(points, grid.bounds(), keys), keys, grid, k)


def hot_cells_per_month(trips: DataFrame, grid: Grid = DEFAULT_GRID, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Hot cells computed separately for each calendar month of pickups: ``month, rank, x, y, z, z_score``."""
    return hot_cells_by(with_month(pickup_points(trips)), ["month"], grid, k)


def hot_cell_persistence(trips: DataFrame, grid: Grid = DEFAULT_GRID, k: int = DEFAULT_TOP_K) -> DataFrame:
    """How many months list each cell among their top ``k``, when first and last, and its best rank."""
    monthly = hot_cells_per_month(trips, grid, k)
    return monthly.groupBy("x", "y", "z").agg(
        F.count(F.lit(1)).alias("months_in_top"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min("rank").cast("int").alias("best_rank"),
    )


def dropoff_hot_cells(trips: DataFrame, grid: Grid = DEFAULT_GRID, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Hot cells of dropoff points and dropoff days instead of pickups."""
    return hot_cells(pickup_points(trips, "dropoff_point", "dropoff_datetime"), grid, k)


def hot_cells_current_trips(trips: DataFrame, grid: Grid = DEFAULT_GRID, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Hot cells counting only the current version of each trip (latest arrival per trip id)."""
    current = latest_rows(trips.select("trip_id", "file_id", "line_no", "received_at",
                                       "pickup_datetime", "pickup_point"))
    return hot_cells(pickup_points(current), grid, k)


def full_grid_scores(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Gi* for every window cell, empty ones included: ``x, y, z, point_count, z_score``.

    The window cells are generated in parallel from a range and left-joined to
    the block totals of the occupied cells, so the work is bounded by the window
    size.  No valid point in the window gives no rows.
    """
    spark = trips.sparkSession
    bounds = grid.bounds()
    cube = checkpointed(space_time_cube(pickup_points(trips), bounds), "cube")
    cells = full_window_sums(spark, cube, grid)
    m = grid_moments(cube, bounds.n_cells).select(F.struct("n", "mean", "sd", "total")).scalar()
    score = gi_star(F.col("neighbour_sum"), F.col("neighbour_cells"), m["mean"], m["sd"], m["n"])
    return cells.where(m["total"] > 0).select("x", "y", "z", "point_count", score.alias("z_score"))


def hot_cell_clusters(trips: DataFrame, grid: Grid = DEFAULT_GRID,
                      threshold: float = SIGNIFICANCE_95) -> DataFrame:
    """Significant hot cells grouped into connected space-time hot spots.

    Two hot cells are linked when they touch in the 3x3x3 sense; a cluster is
    named by its smallest member (x, then y, then z).
    """
    scored = scored_cells(pickup_points(trips), grid).where(F.col("z_score") >= threshold)
    hot = scored.select("x", "y", "z", "z_score")
    cube = hot.select("x", "y", "z", F.lit(1).cast("bigint").alias("point_count"))
    node = F.struct("x", "y", "z")
    edges = neighbour_pairs(cube).where(
        (F.col("x") != F.col("nx")) | (F.col("y") != F.col("ny")) | (F.col("z") != F.col("nz"))
    ).select(node.alias("src"), F.struct(F.col("nx").alias("x"), F.col("ny").alias("y"),
                                         F.col("nz").alias("z")).alias("dst"))
    labels = connected_components(hot.select(node.alias("node")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "component")
        .select(F.col("node.x").alias("x"), F.col("node.y").alias("y"), F.col("node.z").alias("z"),
                F.col("component.x").alias("cluster_x"), F.col("component.y").alias("cluster_y"),
                F.col("component.z").alias("cluster_z"), "cluster_size")
        .join(hot, ["x", "y", "z"])
        .select("x", "y", "z", "z_score", "cluster_x", "cluster_y", "cluster_z", "cluster_size")
    )


def cell_daily_series(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per occupied grid square, its counts on each day step as one array, plus the total."""
    cube = pickup_cube(trips, grid)
    c = F.col("point_count")
    days = range(grid.min_z, grid.max_z + 1)
    return cube.groupBy("x", "y").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("z") == d, c)), F.lit(0)).cast("bigint") for d in days])
        .alias("daily"),
        F.sum(c).cast("bigint").alias("total"),
    )


def cube_rollup(trips: DataFrame, grid: Grid = DEFAULT_GRID, levels: Sequence[int] = (1, 2, 4, 8)) -> DataFrame:
    """Cube counts at coarser spatial resolutions: squares of ``level x level`` cells, z unchanged."""
    cube = pickup_cube(trips, grid)
    k = F.col("level")
    per_level = cube.select("*", F.explode(F.array(*[F.lit(v) for v in levels])).alias("level"))
    return (
        per_level.groupBy(
            k.cast("int").alias("level"),
            F.floor(F.col("x") / k).cast("int").alias("gx"),
            F.floor(F.col("y") / k).cast("int").alias("gy"),
            "z",
        )
        .agg(F.sum("point_count").cast("bigint").alias("point_count"))
    )


def cell_od_flows(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Trips between grid squares of the window: ``ox, oy, dx, dy, trips``; times are ignored."""
    df = with_point(trips.select("pickup_point", "dropoff_point"), "pickup_point", "plon", "plat")
    df = with_point(df, "dropoff_point", "dlon", "dlat")
    b = grid.bounds()
    ox, oy = F.floor(F.col("plon") / b.cell_deg), F.floor(F.col("plat") / b.cell_deg)
    dx, dy = F.floor(F.col("dlon") / b.cell_deg), F.floor(F.col("dlat") / b.cell_deg)
    inside = (
        ox.between(b.min_x, b.max_x) & oy.between(b.min_y, b.max_y)
        & dx.between(b.min_x, b.max_x) & dy.between(b.min_y, b.max_y)
    )
    return (
        df.where(F.col("plon").isNotNull() & F.col("dlon").isNotNull())
        .select(ox.alias("ox"), oy.alias("oy"), dx.alias("dx"), dy.alias("dy"))
        .where(inside)
        .groupBy(*[F.col(c).cast("int").alias(c) for c in ("ox", "oy", "dx", "dy")])
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def approx_cell_count_quantiles(trips: DataFrame, grid: Grid = DEFAULT_GRID,
                                probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of occupied-cell counts (relative rank error about 1/accuracy)."""
    cube = pickup_cube(trips, grid)
    q = cube.agg(
        F.percentile_approx("point_count", list(probabilities), accuracy).alias("values"),
        F.count(F.lit(1)).alias("m"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return (
        q.where(F.col("m") > 0)
        .select(F.inline(F.arrays_zip(ps.alias("p"), F.col("values").alias("value"))))
        .select(F.col("p").cast("double").alias("p"), F.col("value").cast("bigint").alias("value"))
    )


def approx_distinct_per_month(trips: DataFrame, grid: Grid = DEFAULT_GRID, rsd: float = 0.01) -> DataFrame:
    """Per month, HyperLogLog estimates of occupied window cells and distinct trip ids."""
    points = bin_points(with_month(pickup_points(trips)), grid.bounds())
    cell = F.when(F.col("in_window"), F.struct("x", "y", "z"))
    return points.groupBy("month").agg(
        F.approx_count_distinct(cell, rsd).alias("approx_cells"),
        F.approx_count_distinct("trip_id", rsd).alias("approx_trips"),
    )


WINDOW_KEYS = ["window_id", "cell_deg", "min_x", "max_x", "min_y", "max_y", "min_z", "max_z",
               "time_axis", "top_k"]


def cube_per_window(points: DataFrame, windows: DataFrame) -> DataFrame:
    """The cube of each stored study window: its keys, ``x, y, z`` and ``point_count``.

    Points are counted once for each distinct cell size and time axis, of which a
    configuration has few; any number of windows then picks its cells.
    """
    grids = windows.select("cell_deg", "time_axis").distinct().collect()
    structs = [
        F.struct(F.lit(g["cell_deg"]).cast("double").alias("cell_deg"), F.lit(g["time_axis"]).alias("time_axis"))
        for g in grids
    ]
    if not structs:
        structs = [F.struct(F.lit(0.01).alias("cell_deg"), F.lit("").alias("time_axis"))]
    bounds = Bounds.from_columns()
    cells = (
        points.select("lon", "lat", "pickup_ts", F.inline(F.array(*structs)))
        .select(
            "cell_deg", "time_axis",
            cell_index(F.col("lon"), bounds.cell_deg).alias("x"),
            cell_index(F.col("lat"), bounds.cell_deg).alias("y"),
            time_step(F.col("pickup_ts"), bounds).cast("int").alias("z"),
        )
        .groupBy("cell_deg", "time_axis", "x", "y", "z")
        .agg(F.count(F.lit(1)).alias("point_count"))
    )
    inside = in_window(F.col("x"), F.col("y"), F.col("z"), bounds)
    return (
        checkpointed(cells, "grid-cells").join(windows.select(*WINDOW_KEYS), ["cell_deg", "time_axis"])
        .where(inside)
        .select(*WINDOW_KEYS, F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"), "z", "point_count")
    )


def hot_cells_per_study_window(trips: DataFrame, windows: DataFrame) -> DataFrame:
    """The Gi* ranking for every stored grid definition, each with its own top_k."""
    bounds = Bounds.from_columns()
    cube = cube_per_window(pickup_points(trips), windows)
    scored = score_cells(cube, bounds, WINDOW_KEYS)
    ranked = top_k_per_group(scored, ["window_id"], hot_order(), F.col("top_k"))
    return ranked.select("window_id", *RANKED_COLUMNS)


def window_point_coverage(trips: DataFrame, windows: DataFrame) -> DataFrame:
    """Per study window: cells ``n``, points inside, occupied cells, mean and sd of the cube."""
    bounds = Bounds.from_columns()
    cube = cube_per_window(pickup_points(trips), windows)
    moments = grid_moments(cube, bounds.n_cells, WINDOW_KEYS)
    defs = windows.select(*WINDOW_KEYS).withColumn("n_all", bounds.n_cells)
    return (
        defs.join(moments.select("window_id", "occupied", "total", "mean", "sd"), "window_id", "left")
        .select(
            "window_id",
            F.col("n_all").alias("n"),
            F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("points"),
            F.coalesce(F.col("occupied"), F.lit(0)).cast("bigint").alias("occupied"),
            F.coalesce(F.col("mean"), F.lit(0.0)).alias("mean"),
            F.coalesce(F.col("sd"), F.lit(0.0)).alias("sd"),
        )
    )
