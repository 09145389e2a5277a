"""Polygons, corrected significance and monthly releases against plain computations."""

from __future__ import annotations

import glob
import math
import random
import uuid

from pyspark.sql import functions as F

from geoheat.operators.polygons import polygon_points
from geoheat.plans.demand import hot_cold_cells_corrected
from geoheat.plans.hot_cells import full_grid_scores
from geoheat.plans.release import monthly_hotspot_release
from geoheat.session import shared_dir


def _inside(x, y, rings):
    """Even-odd rule by hand, edges first."""
    odd = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                odd = not odd
    return odd


def test_points_in_polygons(spark):
    star = [(math.cos(a) * r / 16, math.sin(a) * r / 16) for a, r in zip([k * math.pi / 5 for k in range(10)], [4, 1] * 5)]
    square = lambda x, y, s: [(x, y), (x + s, y), (x + s, y + s), (x, y + s)]
    shapes = {
        "star": [star],
        "two holes": [square(-0.5, -0.5, 1.0), square(-0.25, -0.25, 0.125), square(0.125, 0.125, 0.25)],
        "closed ring": [[*square(0.0, 0.0, 0.25), (0.0, 0.0)]],
        "far": [square(100.0, 40.0, 0.5)],
        "large": [square(-90.0, -45.0, 128.0), square(-1.0, -1.0, 0.75)],
        "line": [[(0.0, 0.0), (0.25, 0.0)]],
        "nothing": [],
    }
    rng = random.Random(4)
    points = [(rng.randrange(-40, 41) / 64, rng.randrange(-40, 41) / 64) for _ in range(700)]
    points += [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(700)] + [(1e300, 0.0), (100.25, 40.25), (-89.0, 80.0)]
    polygons = spark.createDataFrame(
        [(name, [[{"lon": x, "lat": y} for x, y in ring] for ring in rings]) for name, rings in shapes.items()],
        "polygon string, rings array<array<struct<lon: double, lat: double>>>")
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, lon double, lat double")
    found = {(r.id, r.polygon) for r in polygon_points(table, polygons).collect()}
    assert found == {(i, name) for i, p in enumerate(points) for name, rings in shapes.items() if _inside(*p, rings)}


def test_corrected_significance_follows_the_textbook(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    cells = [((r.x, r.y, r.z), r.z_score, math.erfc(abs(r.z_score) / math.sqrt(2))) for r in full_grid_scores(trips).collect()]
    ordered = sorted(p for _, _, p in cells)
    expected = {}
    for confidence, level in ((90, 0.10), (95, 0.05), (99, 0.01)):
        passed = [p for k, p in enumerate(ordered, 1) if p <= level * k / len(ordered)]
        for cell, z, p in cells:
            if passed and p <= passed[-1]:
                expected[cell] = -confidence if z < 0 else confidence
    assert {(r.x, r.y, r.z): r.confidence for r in hot_cold_cells_corrected(trips).collect()} == expected
    assert hot_cold_cells_corrected(trips.limit(0)).isEmpty()


def test_release_redoes_only_changed_months(spark, make_trips, make_zones):
    folder = f"{shared_dir(spark)}/release-{uuid.uuid4().hex}"
    # Made up for the test: one trip a month, the last one with a bad point.
    times = [f"2010-0{m}-05 10:00:00" for m in (1, 2, 3, 4)]
    trips = make_trips(["(-73.985,40.755)"] * 3 + ["(x,1)"], times)
    zones = make_zones(["-74,40,-73,41"])
    run = lambda lines: {str(r.month): r.trips for r in monthly_hotspot_release(lines, zones, folder).collect()}
    files = lambda kind: {p for p in glob.glob(f"{folder.removeprefix('file:')}/{kind}/month=*/part-*")}
    assert run(trips) == {"2010-01-01": 1, "2010-02-01": 1, "2010-03-01": 1}
    first = files("trips")
    assert run(trips) == {"2010-01-01": 1, "2010-02-01": 1, "2010-03-01": 1} and files("trips") == first
    # The trip of February turns out to be one of March.
    moved = trips.where("trip_id = 2").withColumns({
        "pickup_datetime": F.lit("2010-03-09 11:00:00"), "received_at": F.lit("2011-01-01").cast("timestamp_ntz")})
    assert run(trips.union(moved)) == {"2010-01-01": 1, "2010-03-01": 2}
    kept = {p for p in first if "2010-01" in p}
    assert kept <= files("trips") and not (first - kept) & files("trips")
    lines = [line for p in files("trips") for line in open(p).read().splitlines()]
    assert len(lines) == 3 and all(line.count(";") == 7 for line in lines)
    assert [open(p).read() for p in files("zones") if "2010-03" in p] == ['"-74,40,-73,41",2\n']
    assert spark.read.parquet(f"{folder}/rejected").select("reason").collect() == [("bad_point",)]
