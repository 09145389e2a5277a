"""The space-time grid: cell indices, study windows and the Getis-Ord statistics.

A cell is ``(x, y, z)`` with ``x = floor(lon / cell_deg)``, ``y = floor(lat /
cell_deg)`` (the quotient taken in double precision) and ``z`` the day of the
month, the day of the year or the hour of the day.  A study window is an inclusive box of cell
indices.  Everything here returns native Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_OF_MONTH = "day_of_month"
DAY_OF_YEAR = "day_of_year"
HOUR_OF_DAY = "hour_of_day"
TIME_AXES = (DAY_OF_MONTH, DAY_OF_YEAR, HOUR_OF_DAY)


@dataclass(frozen=True)
class Bounds:
    """A study window as column expressions, either literals or per-row columns."""

    cell_deg: Column
    min_x: Column
    max_x: Column
    min_y: Column
    max_y: Column
    min_z: Column
    max_z: Column
    n_cells: Column
    by_day_of_year: Column
    by_hour: Column

    @staticmethod
    def from_columns() -> "Bounds":
        """Bounds read from columns named like the fields of :class:`Grid`."""
        c = F.col
        n = (
            (c("max_x") - c("min_x") + 1).cast("bigint")
            * (c("max_y") - c("min_y") + 1)
            * (c("max_z") - c("min_z") + 1)
        )
        return Bounds(
            c("cell_deg"), c("min_x"), c("max_x"), c("min_y"), c("max_y"),
            c("min_z"), c("max_z"), n, c("time_axis") == F.lit(DAY_OF_YEAR),
            c("time_axis") == F.lit(HOUR_OF_DAY),
        )


@dataclass(frozen=True)
class Grid:
    """A fixed study window.  The defaults are the standard 81 x 41 x 31 month grid."""

    cell_deg: float = 0.01
    min_x: int = -7450
    max_x: int = -7370
    min_y: int = 4050
    max_y: int = 4090
    min_z: int = 1
    max_z: int = 31
    time_axis: str = DAY_OF_MONTH

    def __post_init__(self) -> None:
        if self.time_axis not in TIME_AXES:
            raise ValueError(f"unknown time axis {self.time_axis!r}")
        if self.min_x > self.max_x or self.min_y > self.max_y or self.min_z > self.max_z:
            raise ValueError("a study window needs min <= max on every axis")
        if not self.cell_deg > 0:
            raise ValueError("cell_deg must be positive")

    @property
    def n_cells(self) -> int:
        return (
            (self.max_x - self.min_x + 1)
            * (self.max_y - self.min_y + 1)
            * (self.max_z - self.min_z + 1)
        )

    def bounds(self) -> Bounds:
        lit = F.lit
        return Bounds(
            lit(float(self.cell_deg)), lit(self.min_x), lit(self.max_x),
            lit(self.min_y), lit(self.max_y), lit(self.min_z), lit(self.max_z),
            lit(self.n_cells).cast("bigint"), lit(self.time_axis == DAY_OF_YEAR),
            lit(self.time_axis == HOUR_OF_DAY),
        )


DEFAULT_GRID = Grid()
"""0.01 degree cells, x -7450..-7370, y 4050..4090, z = day of month 1..31 (102,951 cells)."""

DAY_OF_YEAR_GRID = Grid(max_z=366, time_axis=DAY_OF_YEAR)
"""The default spatial window with z = day of year 1..366 (1,215,486 cells)."""

HOUR_OF_DAY_GRID = Grid(min_z=0, max_z=23, time_axis=HOUR_OF_DAY)
"""The default spatial window with z = hour of day 0..23, all days folded (79,704 cells)."""


def cell_index(coord: Column, cell_deg: Column) -> Column:
    """``floor(coord / cell_deg)`` as BIGINT, dividing in double precision (40.76 -> 4075)."""
    return F.floor(coord / cell_deg)


def time_step(ts: Column, bounds: Bounds) -> Column:
    """Day of month (1..31, months and years fold), day of year (1..366, years fold) or hour (0..23)."""
    return (F.when(bounds.by_day_of_year, F.dayofyear(ts))
            .when(bounds.by_hour, F.hour(ts))
            .otherwise(F.dayofmonth(ts)))


def in_window(x: Column, y: Column, z: Column, bounds: Bounds) -> Column:
    """True when the cell lies inside the window, bounds included."""
    return (
        x.between(bounds.min_x, bounds.max_x)
        & y.between(bounds.min_y, bounds.max_y)
        & z.between(bounds.min_z, bounds.max_z)
    )


def _axis_span(v: Column, lo: Column, hi: Column) -> Column:
    return F.least(v + 1, hi) - F.greatest(v - 1, lo) + 1


def block_size(x: Column, y: Column, z: Column, bounds: Bounds) -> Column:
    """W: how many cells of the 3x3x3 block around a window cell lie in the window.

    27 inside, 18 on a face, 12 on an edge, 8 at a corner; an axis one cell wide
    contributes a factor of 1.
    """
    return (
        _axis_span(x, bounds.min_x, bounds.max_x)
        * _axis_span(y, bounds.min_y, bounds.max_y)
        * _axis_span(z, bounds.min_z, bounds.max_z)
    ).cast("int")


def gi_star(s: Column, w: Column, mean: Column, sd: Column, n: Column) -> Column:
    """Getis-Ord Gi* with binary weights (Ord and Getis, 1995).

    ``(S - mean*W) / (sd * sqrt((n*W - W^2) / (n - 1)))``, and 0 when the
    denominator is 0.
    """
    s_d, w_d, n_d = s.cast("double"), w.cast("double"), n.cast("double")
    spread = F.when(n_d > 1, (n_d * w_d - w_d * w_d) / (n_d - 1)).otherwise(F.lit(0.0))
    den = sd * F.sqrt(spread)
    return F.when(den == 0, F.lit(0.0)).otherwise((s_d - mean * w_d) / den)


def gi_star_full_block(s: Column, mean: Column, sd: Column, n: Column) -> Column:
    """Gi* with W fixed at 27, as if every block lay wholly inside the window."""
    return gi_star(s, F.lit(27), mean, sd, n)


def simple_z(s: Column, mean: Column, sd: Column) -> Column:
    """``(S - mean) / sd``, or 0 when ``sd`` is 0; the block size plays no part."""
    return F.when(sd == 0, F.lit(0.0)).otherwise((s.cast("double") - mean) / sd)


def population_sd(total: Column, sum_sq: Column, n: Column) -> Column:
    """Population deviation over all ``n`` cells, empty ones counting as zeros.

    A negative variance from rounding is clamped to 0.
    """
    n_d = n.cast("double")
    mean = total.cast("double") / n_d
    return F.sqrt(F.greatest(sum_sq.cast("double") / n_d - mean * mean, F.lit(0.0)))


def in_squares(lon: str, lat: str, grid: Grid = DEFAULT_GRID) -> Column:
    """Whether the point lies in a square of the window, whatever its time."""
    x, y = cell_index(F.col(lon), grid.cell_deg), cell_index(F.col(lat), grid.cell_deg)
    return x.between(grid.min_x, grid.max_x) & y.between(grid.min_y, grid.max_y)
