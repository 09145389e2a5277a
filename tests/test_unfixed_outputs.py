"""Queries whose answers are not a single SQL statement, checked by brute force or error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geoheat import jobs


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    nodes = sorted(nodes)
    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_hot_cell_clusters_match_union_find(spark, small):
    got = {(r.x, r.y, r.z): ((r.cluster_x, r.cluster_y, r.cluster_z), r.cluster_size)
           for r in jobs.hot_cell_clusters(spark, small).collect()}
    hot = {(r.x, r.y, r.z) for r in jobs.significant_hot_cells(spark, small).collect()}
    assert set(got) == hot
    want = _components(hot, lambda a, b: all(abs(i - j) <= 1 for i, j in zip(a, b)))
    assert got == want


def test_zone_overlap_groups_match_union_find(spark, small):
    rows = jobs.zone_bounds(spark, small).where("status = 'ok'").select(
        "rectangle", "min_lon", "min_lat", "max_lon", "max_lat").distinct().collect()
    bounds = {r.rectangle: (r.min_lon, r.min_lat, r.max_lon, r.max_lat) for r in rows}

    def meet(a, b):
        (a1, b1, c1, d1), (a2, b2, c2, d2) = bounds[a], bounds[b]
        return a1 <= c2 and a2 <= c1 and b1 <= d2 and b2 <= d1
    want = _components(set(bounds), meet)
    got = {r.rectangle: (r.group_id, r.group_size) for r in jobs.zone_overlap_groups(spark, small).collect()}
    assert got == want


def test_quantiles_within_rank_tolerance(spark, small):
    counts = sorted(r.point_count for r in jobs.space_time_cube(spark, small).collect())
    m = len(counts)
    for r in jobs.approx_cell_count_quantiles(spark, small).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.value]
        assert any(abs(rank - r.p * m) <= 0.01 * m + 1 for rank in ranks), (r.p, r.value)


def test_distinct_estimates_within_five_percent(spark, small):
    points = jobs.point_grid_cells(spark, small)
    exact = (
        jobs.trip_points(spark, small).where("valid")
        .withColumn("month", F.trunc(F.to_date("pickup_ts"), "month"))
        .join(points.select("trip_id", "file_id", "line_no", "x", "y", "z", "in_window").distinct(),
              ["trip_id", "file_id", "line_no"])
        .groupBy("month")
        .agg(F.countDistinct(F.when(F.col("in_window"), F.struct("x", "y", "z"))).alias("cells"),
             F.countDistinct("trip_id").alias("trips"))
    )
    want = {r.month: (r.cells, r.trips) for r in exact.collect()}
    got = {r.month: (r.approx_cells, r.approx_trips) for r in jobs.approx_distinct_per_month(spark, small).collect()}
    assert set(got) == set(want)
    for month, (cells, trips) in want.items():
        assert abs(got[month][0] - cells) <= 0.05 * cells
        assert abs(got[month][1] - trips) <= 0.05 * trips


def test_permutation_pvalues_are_probabilities(spark, small):
    rows = jobs.gi_star_permutation_pvalues(spark, small).collect()
    assert rows and all(0.01 <= r.p_value <= 1.0 for r in rows)
    top = max(rows, key=lambda r: r.z_score)
    assert top.p_value == pytest.approx(0.01)          # nothing among 99 permutations beats the hottest cell


def test_sampled_zone_counts_are_near_exact_ones(spark, small):
    exact = {r.rectangle: r.no_of_points for r in jobs.hot_zone_analysis(spark, small).collect()}
    rows = jobs.approx_hot_zones_sampled(spark, small).collect()
    estimated, counted = sum(r.estimated_points for r in rows), sum(exact.values())
    assert estimated == pytest.approx(counted, rel=0.2)


def test_file_audit_same_without_broadcast(spark, small, monkeypatch):
    from geoheat.plans import reports
    files = spark.read.parquet(f"{small}/trip_files.parquet")
    trips = spark.read.parquet(f"{small}/taxi_trips.parquet")
    broadcast = sorted(reports.trip_file_audit(files, trips).collect())
    monkeypatch.setattr(reports, "BROADCAST_MAX_FILES", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = reports.trip_file_audit(files, trips)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().sparkPlan().toString()
        assert sorted(shuffled.collect()) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
