"""The sparse space-time cube and its neighbourhood aggregates.

Points become cells first, so everything after :func:`space_time_cube` works on
at most one row per occupied window cell, however many points there are.  The
3x3x3 block sums use an offset scatter: each occupied cell sends its count to
its 27 block positions and the targets are summed, which is ``27 * m`` rows
instead of the ``m * m`` comparisons of a band self-join.

Functions take ``keys``: extra grouping columns (a month, a window id) so one
plan scores many independent cubes at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.functions.grid import Bounds, block_size, cell_index, in_window, population_sd, time_step

# The 27 positions of a 3x3x3 block relative to its centre, the centre included.
BLOCK_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _offsets() -> Column:
    return F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx, dy, dz in BLOCK_OFFSETS
    ])


def bin_points(points: DataFrame, bounds: Bounds, lon: str = "lon", lat: str = "lat",
               ts: str | None = "pickup_ts") -> DataFrame:
    """Add cell indices ``x``, ``y`` (BIGINT), the time step ``z`` and ``in_window``.

    Points outside the window keep their cell; ``in_window`` says whether it counts.
    """
    x = cell_index(F.col(lon), bounds.cell_deg)
    y = cell_index(F.col(lat), bounds.cell_deg)
    df = points.withColumn("x", x).withColumn("y", y)
    z = time_step(F.col(ts), bounds) if ts is not None else F.lit(bounds.min_z)
    df = df.withColumn("z", z.cast("int"))
    return df.withColumn("in_window", in_window(F.col("x"), F.col("y"), F.col("z"), bounds))


def space_time_cube(points: DataFrame, bounds: Bounds, keys: Sequence[str] = (),
                    lon: str = "lon", lat: str = "lat", ts: str | None = "pickup_ts") -> DataFrame:
    """Count points per window cell: ``keys, x, y, z INT, point_count BIGINT``.

    Only occupied cells get a row.  The count is partially aggregated before the
    shuffle, so a hot cell (or a single repeated point) costs one row per task.
    """
    binned = bin_points(points, bounds, lon, lat, ts).where("in_window")
    return (
        binned.groupBy(*keys, "x", "y", "z")
        .agg(F.count(F.lit(1)).alias("point_count"))
        .select(*keys, F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"),
                F.col("z").cast("int").alias("z"), "point_count")
    )


def _square(count: Column) -> Column:
    """The square of a count, exact where 64 bits would overflow."""
    whole = count.cast("decimal(19,0)")
    return (whole * whole).cast("decimal(38,0)")


def grid_moments(cube: DataFrame, n_cells: Column, keys: Sequence[str] = ()) -> DataFrame:
    """``n, occupied, total, sum_sq, mean, sd`` over all ``n`` window cells, one pass.

    Empty cells count as zeros, so the mean and the population deviation are
    sums over the occupied cells divided by ``n``.  With no keys and no occupied
    cell the result is a single row of zeros.
    """
    c = F.col("point_count")
    agg = cube.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("occupied"),
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(_square(c)), F.lit(0)).cast("decimal(38,0)").alias("sum_sq"),
    )
    agg = agg.withColumn("n", n_cells.cast("bigint"))
    return agg.select(
        *keys, "n", "occupied", "total", "sum_sq",
        (F.col("total").cast("double") / F.col("n").cast("double")).alias("mean"),
        population_sd(F.col("total"), F.col("sum_sq"), F.col("n")).alias("sd"),
    )


def _scatter(cube: DataFrame, bounds: Bounds, keys: Sequence[str]) -> DataFrame:
    """Each occupied cell's count sent to its block positions that lie in the window."""
    spread = cube.select(*keys, "x", "y", "z", "point_count", F.inline(_offsets()))
    tx, ty, tz = F.col("x") + F.col("dx"), F.col("y") + F.col("dy"), F.col("z") + F.col("dz")
    is_self = (F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dz") == 0)
    return spread.select(
        *keys, tx.alias("tx"), ty.alias("ty"), tz.alias("tz"), "point_count", is_self.alias("is_self"),
    ).where(in_window(F.col("tx"), F.col("ty"), F.col("tz"), bounds))


def neighbourhood_sums(cube: DataFrame, bounds: Bounds, keys: Sequence[str] = ()) -> DataFrame:
    """For each occupied cell: its own count and S, the total of its 3x3x3 block.

    The block includes the cell itself; nothing wraps, and cells outside the
    window contribute nothing.  Targets that received no count from the centre
    offset are empty cells and are dropped.
    """
    return (
        _scatter(cube, bounds, keys)
        .groupBy(*keys, "tx", "ty", "tz")
        .agg(
            F.sum("point_count").alias("neighbour_sum"),
            F.max(F.when(F.col("is_self"), F.col("point_count"))).alias("own"),
        )
        .where(F.col("own").isNotNull())
        .select(*keys, F.col("tx").alias("x"), F.col("ty").alias("y"), F.col("tz").alias("z"),
                F.col("own").alias("point_count"), "neighbour_sum")
    )


def neighbourhood_stats(cube: DataFrame, bounds: Bounds, keys: Sequence[str] = ()) -> DataFrame:
    """Occupied cells with ``point_count``, ``neighbour_sum`` (S) and ``neighbour_cells`` (W)."""
    sums = neighbourhood_sums(cube, bounds, keys)
    return sums.withColumn("neighbour_cells", block_size(F.col("x"), F.col("y"), F.col("z"), bounds))


def neighbour_pairs(cube: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every ordered pair of occupied cells at most one step apart on each axis, self included.

    An equi-join of each cell's 27 offset positions onto the cube, so the work is
    at most ``27 * m`` candidate rows.
    """
    a = cube.select(*keys, "x", "y", "z", F.inline(_offsets())).select(
        *keys, "x", "y", "z",
        (F.col("x") + F.col("dx")).alias("nx"),
        (F.col("y") + F.col("dy")).alias("ny"),
        (F.col("z") + F.col("dz")).alias("nz"),
    )
    b = cube.select(*keys, F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("z").alias("nz"),
                    F.col("point_count").alias("neighbour_count"))
    return a.join(b, [*keys, "nx", "ny", "nz"]).select(
        *keys, "x", "y", "z", "nx", "ny", "nz", "neighbour_count")


def window_cells(spark: SparkSession, bounds_grid) -> DataFrame:
    """Every cell of a fixed window as ``x, y, z INT``, generated in parallel from a range."""
    g = bounds_grid
    nx, ny, nz = g.max_x - g.min_x + 1, g.max_y - g.min_y + 1, g.max_z - g.min_z + 1
    i = F.col("id")
    return spark.range(g.n_cells).select(
        (F.lit(g.min_x) + (i / F.lit(ny * nz)).cast("bigint")).cast("int").alias("x"),
        (F.lit(g.min_y) + ((i / F.lit(nz)).cast("bigint") % ny)).cast("int").alias("y"),
        (F.lit(g.min_z) + (i % nz)).cast("int").alias("z"),
    )


def full_window_sums(spark: SparkSession, cube: DataFrame, grid) -> DataFrame:
    """Every cell of a fixed window with its own count and block total, empty cells as 0."""
    bounds = grid.bounds()
    sums = (
        _scatter(cube, bounds, ())
        .groupBy("tx", "ty", "tz")
        .agg(F.sum("point_count").alias("neighbour_sum"),
             F.max(F.when(F.col("is_self"), F.col("point_count"))).alias("own"))
        .select(F.col("tx").cast("int").alias("x"), F.col("ty").cast("int").alias("y"),
                F.col("tz").cast("int").alias("z"), "neighbour_sum", "own")
    )
    cells = window_cells(spark, grid)
    return (
        cells.join(sums, ["x", "y", "z"], "left")
        .select("x", "y", "z",
                F.coalesce(F.col("own"), F.lit(0)).cast("bigint").alias("point_count"),
                F.coalesce(F.col("neighbour_sum"), F.lit(0)).cast("bigint").alias("neighbour_sum"))
        .withColumn("neighbour_cells", block_size(F.col("x"), F.col("y"), F.col("z"), bounds))
    )
