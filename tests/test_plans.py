"""Physical plan checks: no cartesian products or Python rows in the hot paths, broadcasts where sized."""

from __future__ import annotations

from geoheat import jobs
from geoheat.plans.hot_cells import hot_cell_analysis
from geoheat.plans.hot_zones import hot_zone_analysis


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_cells_plan(spark, sf0001):
    plan = _plan(hot_cell_analysis(spark.read.parquet(f"{sf0001}/taxi_trips.parquet")))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hot_zones_plan(spark, sf0001):
    trips, zones = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("taxi_trips", "zone_rects"))
    plan = _plan(hot_zone_analysis(trips, zones))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.space_time_cube(spark, sf0001))
    assert "ReadSchema: struct<pickup_datetime:string,pickup_point:string>" in plan


def test_hot_keys_are_reduced_before_the_shuffle(spark, sf0001):
    from geoheat.operators.versions import latest_rows
    trips = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    plan = latest_rows(trips)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan            # a trip id repeated many times leaves each task as one row
    cube = _plan(jobs.space_time_cube(spark, sf0001))
    assert "partial_count" in cube


def test_block_sums_need_no_join(spark, sf0001):
    plan = _plan(jobs.neighbourhood_stats(spark, sf0001))
    assert "Join" not in plan and "Generate" in plan
