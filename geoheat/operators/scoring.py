"""Hot-spot scores for the occupied cells of a space-time cube."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.functions.grid import Bounds, gi_star, gi_star_full_block, simple_z
from geoheat.operators.cube import grid_moments, neighbourhood_stats
from geoheat.session import checkpointed

GI_STAR = "gi_star"
SIMPLE = "simple"
UNCORRECTED = "uncorrected"
METHODS = (GI_STAR, SIMPLE, UNCORRECTED)


def with_moments(cells: DataFrame, cube: DataFrame, bounds: Bounds, keys: Sequence[str] = ()) -> DataFrame:
    """Attach ``n``, ``mean`` and ``sd`` of each key's cube to its cells.

    Without keys the moments are one row, attached as a scalar subquery; with
    keys they are one row per key and joined on it (a small side that adaptive
    execution broadcasts once its measured size is known).
    """
    moments = grid_moments(cube, bounds.n_cells, keys)
    if keys:
        return cells.join(moments.select(*keys, "n", "mean", "sd"), list(keys))
    row = moments.select(F.struct("n", "mean", "sd")).scalar()
    return cells.select("*", row["n"].alias("n"), row["mean"].alias("mean"), row["sd"].alias("sd"))


def score_cells(cube: DataFrame, bounds: Bounds, keys: Sequence[str] = (), method: str = GI_STAR,
                materialize: bool = True) -> DataFrame:
    """Occupied cells with ``point_count``, ``neighbour_sum``, ``neighbour_cells`` and ``z_score``.

    ``gi_star`` is the edge-corrected statistic; ``uncorrected`` fixes the block
    at 27 cells; ``simple`` is ``(S - mean) / sd``.  Only occupied cells are
    scored, even where an empty cell would score higher.

    The cube is used twice (block sums and moments).  It holds at most one row
    per window cell whatever the input size, so by default it is written once
    to the shared folder and both uses read that table: the input is scanned
    and parsed exactly once, and nothing before the cube is recomputed if an
    executor is lost later.
    """
    if method not in METHODS:
        raise ValueError(f"unknown scoring method {method!r}; expected one of {METHODS}")
    if materialize and not cube.isStreaming:
        cube = checkpointed(cube, "cube")
    stats = with_moments(neighbourhood_stats(cube, bounds, keys), cube, bounds, keys)
    s, w = F.col("neighbour_sum"), F.col("neighbour_cells")
    mean, sd, n = F.col("mean"), F.col("sd"), F.col("n")
    if method == GI_STAR:
        score = gi_star(s, w, mean, sd, n)
    elif method == UNCORRECTED:
        score = gi_star_full_block(s, mean, sd, n)
    else:
        score = simple_z(s, mean, sd)
    return stats.select(*keys, "x", "y", "z", "point_count", "neighbour_sum", "neighbour_cells",
                        score.alias("z_score"))
