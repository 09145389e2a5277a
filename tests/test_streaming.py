"""Streaming jobs over a landing folder, stopped and restarted part-way."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from geoheat.plans.hot_cells import pickup_cube
from geoheat.plans.incremental import CUBE_SCHEMA
from geoheat.session import shared_dir
from geoheat.sources.parts import read_totals, write_batch
from geoheat.streaming import jobs as sj

ONCE = {"availableNow": True}


def _lines(make_trips, n, offset):
    points = ["(-73.985,40.755)", "(-73.99,40.76)", "(bad)", "(-73.95,40.80)"]
    times = ["2009-01-15 10:00:00", "2009-01-16 10:00:00", "2009-01-17 10:00:00", "2009-02-30 10:00:00"]
    df = make_trips([points[i % 4] for i in range(n)], [times[i % 4] for i in range(n)])
    return (df.withColumn("line_no", F.col("line_no") + offset)
            .withColumn("trip_id", (F.col("line_no") % 5).cast("bigint"))
            .withColumn("received_at", (F.lit(dt.datetime(2009, 2, 1)) + F.make_interval(secs=F.col("line_no"))).cast("timestamp_ntz")))


def test_cube_counts_survive_restart(spark, make_trips):
    base = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex}"
    landing = f"{base}/landing"
    first, second = _lines(make_trips, 40, 0), _lines(make_trips, 30, 100)
    first.coalesce(1).write.mode("append").parquet(landing)
    sj.start_cube_counts(sj.trip_line_stream(spark, landing), f"{base}/out", f"{base}/ckpt",
                         trigger=ONCE).awaitTermination()
    second.coalesce(1).write.mode("append").parquet(landing)
    sj.start_cube_counts(sj.trip_line_stream(spark, landing), f"{base}/out", f"{base}/ckpt",
                         trigger=ONCE).awaitTermination()
    got = sorted(read_totals(spark, f"{base}/out", CUBE_SCHEMA).collect())
    want = sorted(pickup_cube(first.unionByName(second)).collect())
    assert got == want


def test_dedup_keeps_first_arrival_across_restart(spark, make_trips):
    base = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex}"
    landing = f"{base}/landing"
    first, second = _lines(make_trips, 12, 0), _lines(make_trips, 12, 100)
    first.coalesce(1).write.mode("append").parquet(landing)
    sj.start_trip_dedup(sj.trip_line_stream(spark, landing), f"{base}/out", f"{base}/ckpt", ONCE).awaitTermination()
    second.coalesce(1).write.mode("append").parquet(landing)
    sj.start_trip_dedup(sj.trip_line_stream(spark, landing), f"{base}/out", f"{base}/ckpt", ONCE).awaitTermination()
    got = {r.trip_id: r.line_no for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {t: min(i for i in range(1, 13) if i % 5 == t) for t in range(5)}


def test_trip_points_route_rejects(spark, make_trips):
    base = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex}"
    landing = f"{base}/landing"
    _lines(make_trips, 20, 0).coalesce(1).write.parquet(landing)
    sj.start_trip_points(sj.trip_line_stream(spark, landing), f"{base}/points", f"{base}/quarantine",
                         f"{base}/ckpt", ONCE).awaitTermination()
    points = sj.read_points_output(spark, f"{base}/points").count()
    rejected = spark.read.parquet(f"{base}/quarantine").count()
    assert points + rejected == 20 and rejected == 10


def test_replayed_batch_counts_once(spark):
    base = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex}"
    cells = [(1, 2, 3, 5), (1, 2, 4, 1)]
    assert read_totals(spark, base, CUBE_SCHEMA).collect() == []
    for batch_id, rows in ((0, cells), (1, cells[:1]), (1, cells[:1])):
        write_batch(spark.createDataFrame(rows, CUBE_SCHEMA), base, batch_id)
    assert sorted(map(tuple, read_totals(spark, base, CUBE_SCHEMA).collect())) == [(1, 2, 3, 10), (1, 2, 4, 1)]
