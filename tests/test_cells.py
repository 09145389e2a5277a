"""Binning, the cube, block sums, Gi* and its variants on fixtures with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geoheat.functions.grid import Grid, gi_star, population_sd
from geoheat.operators.cube import neighbour_pairs, space_time_cube
from geoheat.operators.scoring import GI_STAR, SIMPLE, UNCORRECTED, score_cells
from geoheat.plans import hot_cells as hc

BINNING = [
    ("(-73.985,40.755)", "2009-01-15 13:00:00", -7399, 4075, 15, True),
    ("(-74.04,40.76)", "2009-01-15 12:30:00", -7405, 4075, 15, True),
    ("(-74.50,40.50)", "2009-01-01 00:10:00", -7450, 4050, 1, True),
    ("(-73.695,40.905)", "2009-01-31 23:59:59", -7370, 4090, 31, True),
    ("(-73.985,40.755)", "2009-02-15 08:00:00", -7399, 4075, 15, True),
    ("(-73.685,40.755)", "2009-01-15 08:00:00", -7369, 4075, 15, False),
    ("(0,0)", "2009-01-15 08:00:00", 0, 0, 15, False),
]


def test_binning(spark, make_trips):
    trips = make_trips([b[0] for b in BINNING], [b[1] for b in BINNING])
    got = {r.trip_id: (r.x, r.y, r.z, r.in_window) for r in hc.point_grid_cells(trips).collect()}
    for i, (_, _, x, y, z, inside) in enumerate(BINNING):
        assert got[i + 1] == (x, y, z, inside), BINNING[i]


def test_day_of_year_axis(spark, make_trips):
    trips = make_trips(["(-73.985,40.755)"] * 2, ["2009-02-15 08:00:00", "2012-12-31 10:00:00"])
    rows = hc.hot_cells_day_of_year(trips).collect()
    assert sorted(r.z for r in rows) == [46, 366]


SMALL = Grid(cell_deg=1.0, min_x=0, max_x=4, min_y=0, max_y=4, min_z=1, max_z=5)
CUBE = {(4, 4, 5): 4, (0, 0, 1): 3, (1, 0, 1): 1, (3, 2, 3): 1, (2, 2, 3): 5, (2, 2, 1): 2}
# x, y, z, S, W, Gi*, simple, uncorrected -- in Gi* rank order
EXPECTED = [
    (4, 4, 5, 4, 8, 1.648759, 5.893680, 0.179253),
    (0, 0, 1, 4, 8, 1.648759, 5.893680, 0.179253),
    (1, 0, 1, 4, 12, 1.134156, 5.893680, 0.179253),
    (3, 2, 3, 6, 27, 0.838271, 8.937937, 0.838271),
    (2, 2, 3, 6, 27, 0.838271, 8.937937, 0.838271),
    (2, 2, 1, 2, 18, -0.117411, 2.849424, -0.479765),
]


def _small_points(spark, cube=CUBE):
    rows = []
    for (x, y, z), c in cube.items():
        rows += [(x + 0.5, y + 0.5, f"2009-01-{z:02d} 10:00:00")] * c
    return (spark.createDataFrame(rows, "lon DOUBLE, lat DOUBLE, t STRING")
            .withColumn("pickup_ts", F.col("t").cast("timestamp_ntz")))


def test_small_cube_scores(spark):
    bounds = SMALL.bounds()
    cube = space_time_cube(_small_points(spark), bounds)
    scores = {}
    for method in (GI_STAR, SIMPLE, UNCORRECTED):
        for r in score_cells(cube, bounds, method=method).collect():
            scores.setdefault((r.x, r.y, r.z), {})[method] = (r.neighbour_sum, r.neighbour_cells, r.z_score)
    for x, y, z, s, w, g, simple, unc in EXPECTED:
        got = scores[(x, y, z)]
        assert got[GI_STAR][:2] == (s, w)
        assert got[GI_STAR][2] == pytest.approx(g, abs=1e-6)
        assert got[SIMPLE][2] == pytest.approx(simple, abs=1e-6)
        assert got[UNCORRECTED][2] == pytest.approx(unc, abs=1e-6)
    ranked = hc.hot_cells(_small_points(spark), SMALL, k=50).orderBy("rank").collect()
    assert [(r.x, r.y, r.z) for r in ranked] == [e[:3] for e in EXPECTED]
    assert [r.rank for r in ranked] == list(range(1, 7))


def test_constant_grid_scores_zero(spark):
    full = {(x, y, z): 2 for x in range(5) for y in range(5) for z in range(1, 6)}
    rows = hc.hot_cells(_small_points(spark, full), SMALL, k=200).collect()
    assert len(rows) == 125 and all(r.z_score == 0.0 for r in rows)


def test_empty_input_gives_no_rows(spark, make_trips):
    trips = make_trips(["(0,0)"])
    assert hc.hot_cell_analysis(trips).count() == 0
    assert hc.full_grid_scores(trips).count() == 0
    moments = hc.cube_moments(trips).first()
    assert (moments.occupied, moments.total, moments.mean, moments.sd) == (0, 0, 0.0, 0.0)


def test_formula_anchor(spark):
    n, total, sum_sq = 102951, 100000, 10211498
    df = spark.createDataFrame([(s,) for s in (4115, 3995, 3762, 3437)], "s BIGINT")
    mean = F.lit(total) / F.lit(float(n))
    sd = population_sd(F.lit(total), F.lit(sum_sq), F.lit(n))
    got = [r.g for r in df.select(gi_star(F.col("s"), F.lit(27), mean, sd, F.lit(n)).alias("g")).collect()]
    want = [79.39845481859541, 77.06821726123778, 72.54367267070168, 66.23261261952474]
    for a, b in zip(got, want):
        assert math.isclose(a, b, abs_tol=1e-9)


def test_neighbour_pairs_match_brute_force(spark):
    bounds = SMALL.bounds()
    cube = space_time_cube(_small_points(spark), bounds)
    got = {(r.x, r.y, r.z, r.nx, r.ny, r.nz): r.neighbour_count for r in neighbour_pairs(cube).collect()}
    want = {}
    for a in CUBE:
        for b, c in CUBE.items():
            if all(abs(i - j) <= 1 for i, j in zip(a, b)):
                want[(*a, *b)] = c
    assert got == want


