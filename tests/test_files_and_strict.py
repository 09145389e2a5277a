"""Text input and output, rejected-line reports, strict runs and the task runner."""

from __future__ import annotations

import glob
import os
import uuid

import pytest

from geoheat import jobs
from geoheat.plans.runner import parse_tasks, run_hot_cell_analysis, run_hot_zone_analysis, run_tasks
from geoheat.session import shared_dir
from geoheat.sources.trips import read_trip_lines_csv


def _write(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")


def _base(spark):
    return f"{shared_dir(spark)}/test-files-{uuid.uuid4().hex}".replace("file:", "")


# Trip lines made up for the test; the fourth is short and the fifth has a bad point.
TRIP_LINES = [
    "a;2009-01-15 13:00:00;b;c;d;(1,1);e",
    "a;2009-01-15 13:00:00;b;c;d;(1,1);e;7.5;extra",
    "a;2009-01-16 13:00:00;b;c;d;(2,2)",
    "a;2009-01-16 13:00:00",
    "a;2009-01-17 13:00:00;b;c;d;(abc,40.7);e",
]
ZONE_LINES = ["0,0,2,2", "", "0.0,0,2,2", "1,2,3", " ", "2,2,0,0"]


def test_read_trip_lines_by_position(spark):
    base = _base(spark)
    _write(f"{base}/trips", TRIP_LINES)
    rows = read_trip_lines_csv(spark, f"{base}/trips").orderBy("pickup_point").collect()
    assert len(rows) == 5
    assert sorted(r.pickup_point for r in rows if r.pickup_point) == ["(1,1)", "(1,1)", "(2,2)", "(abc,40.7)"]


def test_hot_zone_run_writes_one_ordered_part(spark):
    base = _base(spark)
    _write(f"{base}/trips", TRIP_LINES)
    _write(f"{base}/zones", ZONE_LINES)
    n = run_hot_zone_analysis(spark, f"{base}/trips", f"{base}/zones", f"{base}/out", f"{base}/rejected")
    parts = glob.glob(f"{base}/out/part-*")
    assert n == 2 and len(parts) == 1
    assert open(parts[0]).read().splitlines() == ['"0,0,2,2",3', '"0.0,0,2,2",3']
    reasons = {r.reason for r in spark.read.parquet(f"{base}/rejected/trip_lines").collect()}
    assert reasons == {"missing_field", "bad_point"}
    zone_reasons = sorted(r.reason for r in spark.read.parquet(f"{base}/rejected/zone_lines").collect())
    assert zone_reasons == ["inverted", "malformed", "missing", "missing"]


def test_strict_run_fails_without_writing(spark):
    base = _base(spark)
    _write(f"{base}/trips", TRIP_LINES)
    _write(f"{base}/zones", ZONE_LINES)
    with pytest.raises(Exception, match="malformed"):
        run_hot_zone_analysis(spark, f"{base}/trips", f"{base}/zones", f"{base}/out", strict=True)
    assert not os.path.exists(f"{base}/out")
    with pytest.raises(Exception, match="malformed"):
        run_hot_cell_analysis(spark, f"{base}/trips", f"{base}/cells", strict=True)
    assert not os.path.exists(f"{base}/cells")


def test_task_runner(spark):
    base = _base(spark)
    _write(f"{base}/trips", TRIP_LINES)
    _write(f"{base}/zones", ZONE_LINES)
    prefix, tasks = parse_tasks([f"{base}/out", "HotZoneAnalysis", "t", "z", "hotcellanalysis", "t"])
    assert [(t.index, t.name, t.paths) for t in tasks] == [(0, "HotZoneAnalysis", ["t", "z"]),
                                                          (1, "hotcellanalysis", ["t"])]
    result = run_tasks(spark, [f"{base}/out", "hotzoneanalysis", f"{base}/trips", f"{base}/zones",
                               "hotcellanalysis", f"{base}/trips"]).orderBy("task_index").collect()
    assert [(r.task_index, r.output_path.endswith(f"out{r.task_index}")) for r in result] == [(0, True), (1, True)]
    assert result[0].rows_written == 2
    with pytest.raises(ValueError, match="unknown task"):
        run_tasks(spark, [f"{base}/bad", "hotzoneanalysis", f"{base}/trips", f"{base}/zones", "fooanalysis"])
    assert os.path.exists(f"{base}/bad0")
    with pytest.raises(ValueError, match="exactly one"):
        run_tasks(spark, [f"{base}/bad2", "hotcellanalysis"])


def test_jobs_write_their_results_and_rejected_lines(spark, make_trips, make_zones):
    base = f"{shared_dir(spark)}/test-jobs-{uuid.uuid4().hex}"
    # Made-up lines: a repeated point, one outside all zones, a bad point and a bad time.
    points = ["(1,1)", "(1,1)", "(9,9)", "(bad)", "(1,1)"]
    times = ["2009-01-15 10:00:00"] * 4 + ["2009-02-30 10:00:00"]
    make_trips(points, times).write.parquet(f"{base}/taxi_trips.parquet")
    make_zones([" 0,0,2,2 ", "0,0,2,2", "5,5,4,4", "none"]).write.parquet(f"{base}/zone_rects.parquet")
    found = jobs.hot_zone_analysis(spark, base, f"{base}/zones").orderBy("pos").collect()
    assert [tuple(r) for r in found] == [(1, " 0,0,2,2 ", 3), (2, "0,0,2,2", 3)]
    assert [r.value for r in spark.read.text(f"{base}/zones/result").collect()] == ['" 0,0,2,2 ",3', '"0,0,2,2",3']
    assert [r.reason for r in spark.read.parquet(f"{base}/zones/rejected/trip_lines").collect()] == ["bad_point"]
    assert spark.read.parquet(f"{base}/zones/rejected/zone_lines").count() == 2
    jobs.hot_zone_analysis_all_zones(spark, base, f"{base}/all")
    assert [r.value for r in spark.read.text(f"{base}/all/result").collect()][-1] == '"5,5,4,4",0'
    rejected = jobs.trip_validation_quarantine(spark, base, f"{base}/trips")
    assert sorted(r.reason for r in rejected.collect()) == ["bad_point", "bad_time"]
    assert spark.read.parquet(f"{base}/trips/kind=points").count() == 3
    assert jobs.zone_validation_quarantine(spark, base, f"{base}/zone_lines").count() == 2
