"""Hot zones: containment rules, text identity, duplicates, and the tiled join against brute force."""

from __future__ import annotations

import random

import pytest

from geoheat.operators.range_join import ZoneIndex, intersecting_pairs, zone_point_counts
from geoheat.plans import hot_zones as hz

FIXTURE_POINTS = ["(0,0)", "(1,1)", "(1,1)", "(2,2)", "(3,1.5)", "(4,4)", "(10.5,0.5)"]
FIXTURE_ZONES = ["0,0,2,2", "0.0,0,2,2", "1,1,3,3", "1,1,3,3", "10,0,11,1", "2,2,0,0", "2,2,2,2", "5,5,6,6"]


def test_zone_fixture(spark, make_trips, make_zones):
    rows = hz.hot_zone_analysis(make_trips(FIXTURE_POINTS), make_zones(FIXTURE_ZONES)).orderBy("pos").collect()
    assert [(r.pos, r.rectangle, r.no_of_points) for r in rows] == [
        (1, "0,0,2,2", 4),      # corners inside, repeated points count
        (2, "0.0,0,2,2", 4),    # identity is the text
        (3, "1,1,3,3", 8),      # a duplicated zone doubles
        (4, "10,0,11,1", 1),    # text order puts 10 before 2
        (5, "2,2,2,2", 1),      # zero area
    ]


def test_all_zones_lists_empty_and_inverted(spark, make_trips, make_zones):
    rows = hz.hot_zone_analysis_all_zones(make_trips(FIXTURE_POINTS), make_zones(FIXTURE_ZONES)).collect()
    got = {r.rectangle: r.no_of_points for r in rows}
    assert got["2,2,0,0"] == 0 and got["5,5,6,6"] == 0 and got["1,1,3,3"] == 8
    assert sorted(r.pos for r in rows) == list(range(1, 8))


def test_times_are_not_read(spark, make_trips, make_zones):
    trips = make_trips(["(1,1)", "(1,1)"], ["2009-02-30 01:00:00", None])
    rows = hz.hot_zone_analysis(trips, make_zones(["0,0,2,2"])).collect()
    assert [(r.rectangle, r.no_of_points) for r in rows] == [("0,0,2,2", 2)]


def _brute(points, zones):
    counts = {}
    for text, (a, b, c, d) in zones:
        for lon, lat in points:
            if a <= lon <= c and b <= lat <= d:
                counts[text] = counts.get(text, 0) + 1
    return counts


def _random_case(seed):
    rng = random.Random(seed)
    points = []
    for _ in range(400):
        if rng.random() < 0.2:
            points.append((round(rng.uniform(-1, 1), 2), round(rng.uniform(-1, 1), 2)))  # on grid lines
        else:
            points.append((rng.uniform(-3, 3), rng.uniform(-3, 3)))
    points += [(0.0, 0.0)] * 30                     # a hot repeated point
    zones = []
    for i in range(60):
        a, b = rng.uniform(-3, 3), rng.uniform(-3, 3)
        w = rng.choice([0.0, 0.01, 0.05, 0.3, 2.0, 9.0])
        h = rng.choice([0.0, 0.02, 0.1, 1.0, 7.0])
        zones.append((f"z{i}", (a, b, a + w, b + h)))
    zones.append(("world", (-600.0, -600.0, 600.0, 600.0)))   # larger than the tiling clamp
    zones.append(("z0", zones[0][1]))                          # a repeated text counts twice
    return points, zones


@pytest.mark.parametrize("seed,tile,limit", [(1, 0.02, 1_000_000), (2, 0.5, 1_000_000), (3, 0.02, 0)])
def test_tiled_join_matches_brute_force(spark, seed, tile, limit):
    points, zones = _random_case(seed)
    pts = spark.createDataFrame(points, "lon DOUBLE, lat DOUBLE").repartition(5)
    zdf = spark.createDataFrame([(t, *b) for t, b in zones],
                                "rectangle STRING, min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE")
    got = {r.rectangle: r.no_of_points
           for r in zone_point_counts(pts, zdf, tile_deg=tile, broadcast_max_rows=limit).collect()}
    assert got == _brute(points, zones)


def test_index_uses_several_levels_for_large_zones(spark):
    zdf = spark.createDataFrame([("small", 0.0, 0.0, 0.01, 0.01), ("large", -50.0, -50.0, 50.0, 50.0)],
                                "rectangle STRING, min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE")
    index = ZoneIndex.build(zdf)
    assert len(index.levels) == 2 and index.tile_rows < 1000


def test_intersecting_pairs_match_brute_force(spark):
    _, zones = _random_case(7)
    distinct = dict(zones)
    zdf = spark.createDataFrame([(t, *b) for t, b in distinct.items()],
                                "rectangle STRING, min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE")
    got = {(r.rect_a, r.rect_b) for r in intersecting_pairs(zdf).collect()}
    want = set()
    items = sorted(distinct.items())
    for i, (ta, (a1, b1, c1, d1)) in enumerate(items):
        for tb, (a2, b2, c2, d2) in items[i + 1:]:
            if a1 <= c2 and a2 <= c1 and b1 <= d2 and b2 <= d1:
                want.add((ta, tb))
    assert got == want
    assert len(got) == len(intersecting_pairs(zdf).collect())   # each pair once


def test_overlap_groups(spark, make_zones):
    zones = make_zones(["0,0,1,1", "1,1,2,2", "2,2,3,3", "5,5,6,6", "0.0,0,1,1"])
    got = {r.rectangle: (r.group_id, r.group_size) for r in hz.zone_overlap_groups(zones).collect()}
    assert got["2,2,3,3"] == ("0,0,1,1", 4) and got["0.0,0,1,1"] == ("0,0,1,1", 4)
    assert got["5,5,6,6"] == ("5,5,6,6", 1)


def test_od_flows_multiply(spark, make_zones):
    rows = [(1, 1, i, "V", "2009-01-01 00:00:00", None, None, None, "(0.5,0.5)", "(1.5,1.5)", None, None)
            for i in range(3)]
    trips = spark.createDataFrame(rows, "trip_id BIGINT, file_id BIGINT, line_no BIGINT, vendor_id STRING, "
                                        "pickup_datetime STRING, dropoff_datetime STRING, passenger_count STRING, "
                                        "trip_distance STRING, pickup_point STRING, dropoff_point STRING, "
                                        "fare_amount STRING, received_at TIMESTAMP_NTZ")
    zones = make_zones(["0,0,1,1", "0,0,1,1", "1,1,2,2", "0,0,2,2"])
    got = {(r.origin, r.destination): r.trips for r in hz.zone_od_flows(trips, zones).collect()}
    assert got == {("0,0,1,1", "1,1,2,2"): 6, ("0,0,1,1", "0,0,2,2"): 6,
                   ("0,0,2,2", "1,1,2,2"): 3, ("0,0,2,2", "0,0,2,2"): 3}


def test_zones_around_hot_cells_needs_whole_square(spark, make_trips, make_zones):
    trips = make_trips(["(-73.985,40.755)"] * 5)
    zones = make_zones(["-74.0,40.75,-73.98,40.76", "-73.99,40.75,-73.985,40.76"])
    rows = hz.zones_around_hot_cells(trips, zones).collect()
    assert {r.rectangle for r in rows} == {"-74.0,40.75,-73.98,40.76"}
