"""Results hold for very large counts, many study windows and any session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoheat.functions.grid import DEFAULT_GRID
from geoheat.operators.scoring import score_cells
from geoheat.operators.validation import valid_points
from geoheat.operators.versions import latest_rows
from geoheat.plans.hot_cells import hot_cells_per_study_window
from geoheat.streaming.jobs import start_zone_hourly_watermarked


def test_cells_of_billions_of_points_score(spark):
    cells = [(-7400, 4070, z, 4_000_000_000) for z in range(1, 32)]
    cube = spark.createDataFrame(cells, "x INT, y INT, z INT, point_count BIGINT")
    scores = [r.z_score for r in score_cells(cube, DEFAULT_GRID.bounds()).collect()]
    assert len(scores) == 31 and min(scores) > 0


def test_a_thousand_study_windows(spark, make_trips):
    window = spark.range(1001).select(
        F.col("id").alias("window_id"), F.lit(0.01).alias("cell_deg"), F.lit(-7450).alias("min_x"),
        F.lit(-7370).alias("max_x"), F.lit(4050).alias("min_y"), F.lit(4090).alias("max_y"), F.lit(1).alias("min_z"),
        F.lit(31).alias("max_z"), F.lit("day_of_month").alias("time_axis"), F.lit(5).alias("top_k"),
    )
    assert hot_cells_per_study_window(make_trips(["(-73.985,40.755)"]), window).count() == 1001


def test_planning_starts_no_job(spark, make_trips):
    tracker, group = spark.sparkContext.statusTracker(), "planning"
    spark.sparkContext.setJobGroup(group, group)
    valid_points(latest_rows(make_trips(["(1,1)"] * 3)))
    assert not tracker.getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup("other", "other")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_hourly_windows_follow_the_wall_clock(spark, make_trips, make_zones, tmp_path, zone):
    times = ["2009-03-08 02:30:00", "2009-03-08 10:15:00", "2009-03-09 10:00:00"]
    make_trips(["(1,1)"] * 3, times).write.parquet(str(tmp_path / "in"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        lines = spark.readStream.schema(make_trips([]).schema).parquet(str(tmp_path / "in"))
        out = str(tmp_path / "out")
        start_zone_hourly_watermarked(
            lines, make_zones(["0,0,2,2"]), out, str(tmp_path / "log"), trigger={"availableNow": True}
        ).awaitTermination()
        found = [str(r[0]) for r in spark.read.parquet(out).select("hour_start").orderBy("hour_start").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == ["2009-03-08 02:00:00", "2009-03-08 10:00:00"]
