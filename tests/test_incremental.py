"""Incremental file jobs: stopping and resuming ends in the same table, and reruns change nothing."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from geoheat import session
from geoheat.plans import incremental as inc
from geoheat.session import shared_dir

FILES_DDL = "file_id BIGINT, file_name STRING, file_kind STRING, delivered_at TIMESTAMP_NTZ"


def _data(spark, make_trips):
    points = ["(-73.985,40.755)", "(-73.99,40.76)", "(abc,1)", "(-73.985,40.755)", "(-73.95,40.80)", "(1,1)"]
    trips = make_trips(points * 3)
    # spread the lines over files 10..15 and give every trip id a second, later version
    trips = trips.withColumn("file_id", (F.col("line_no") % 6 + 10).cast("bigint")) \
        .withColumn("trip_id", (F.col("line_no") % 7).cast("bigint")) \
        .withColumn("received_at", (F.lit(dt.datetime(2010, 1, 1)) + F.make_interval(secs=F.col("line_no"))).cast("timestamp_ntz"))
    copies = trips.where(F.col("line_no") < 4)         # exact copies of a few lines
    files = spark.createDataFrame(
        [(10 + i, f"f{i}.csv", "regular", dt.datetime(2010, 1, 1 + (5 - i))) for i in range(6)], FILES_DDL)
    return files, trips.unionByName(copies)


def _state(spark):
    return f"{shared_dir(spark)}/test-incremental-{uuid.uuid4().hex}"


def test_cube_resume_equals_single_run(spark, make_trips):
    files, lines = _data(spark, make_trips)
    one = sorted(inc.merge_cube(files, lines, _state(spark)).collect())
    state = _state(spark)
    for _ in range(2):
        inc.merge_cube(files, lines, state, max_files=2)
    assert spark.read.parquet(f"{state}/applied").count() == 4
    resumed = sorted(inc.merge_cube(files, lines, state).collect())
    assert one == resumed == sorted(inc.merge_cube(files, lines, state).collect())
    in_window = lines.where("pickup_point NOT IN ('(abc,1)', '(1,1)')").count()   # (1,1) lies outside the grid
    assert sum(r.point_count for r in one) == in_window


def test_files_stored_but_not_recorded_count_once(spark, make_trips):
    files, lines = _data(spark, make_trips)
    zones = spark.createDataFrame([(1, "a", "-74,40.7,-73.9,40.9"), (2, "a", "-74,40.7,-73.9,40.9")],
                                  "zone_line BIGINT, zone_file STRING, rectangle STRING")
    state = _state(spark)
    one = inc.merge_zone_counts(files, lines, zones, _state(spark)).collect()
    # A run that stopped after storing two files' counts: its rows exist, its record does not.
    stopped = _state(spark)
    inc.merge_zone_counts(files, lines, zones, stopped, max_files=2)
    spark.read.parquet(f"{stopped}/rows").write.partitionBy("file_id").parquet(f"{state}/rows")
    assert inc.merge_zone_counts(files, lines, zones, state).collect() == one
    assert one[0].no_of_points == 2 * lines.where("pickup_point NOT IN ('(abc,1)', '(1,1)')").count()


def test_upsert_rerun_changes_nothing(spark, make_trips):
    files, lines = _data(spark, make_trips)
    state = _state(spark)
    inc.current_trips(lines, state, max_files=4)
    first = sorted(inc.current_trips(lines, state).collect())
    again = sorted(inc.current_trips(lines, state).collect())
    assert first == again
    latest = {}
    for r in lines.collect():
        key = (r.received_at, r.file_id, r.line_no)
        if r.trip_id not in latest or key > latest[r.trip_id][0]:
            latest[r.trip_id] = (key, r)
    assert {r.trip_id: r.line_no for r in first} == {k: v[1].line_no for k, v in latest.items()}


def test_ingest_loads_each_line_once(spark, make_trips):
    files, lines = _data(spark, make_trips)
    state = _state(spark)
    inc.ingest_trips(files, lines, state, max_files=2)
    table = inc.ingest_trips(files, lines, state)
    assert table.count() == lines.select("file_id", "line_no").distinct().count()


def test_later_files_join_the_stored_trips(spark, make_trips):
    state = _state(spark)
    lines = make_trips(["(1,1)", "(2,2)"]).withColumn("file_id", F.col("line_no"))
    assert inc.current_trips(lines.where("file_id = 1"), state).count() == 1
    assert inc.current_trips(lines, state).count() == 2
    assert inc.current_trips(lines, state).count() == 2


def test_many_trips_are_dealt_to_more_tasks(spark, make_trips, monkeypatch):
    lines = _data(spark, make_trips)[1].withColumn("trip_id", F.col("line_no"))
    usual, before = inc.current_trips(lines, _state(spark)), spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(session, "TASK_ROWS", 1)
    dealt = inc.current_trips(lines, _state(spark))
    assert dealt.rdd.getNumPartitions() > int(before) >= usual.rdd.getNumPartitions()
    assert sorted(dealt.collect()) == sorted(usual.collect())
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
