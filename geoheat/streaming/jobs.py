"""Structured Streaming versions of the analyses, for trip lines that keep arriving.

Every job takes a streaming DataFrame of trip lines (the columns of a
delivered trip table, from any source: files landing in a folder, a message
bus) and starts a query that keeps its results in written tables.  Progress
and state live in the query's checkpoint folder, so a restarted query neither
loses nor double counts a line:

* each batch's rows and counts go to a partition named by the batch id, which a replay
  overwrites; totals and current trips are worked out on reading;
* event-time windows keep their state in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoheat.functions.grid import DEFAULT_GRID, Grid
from geoheat.operators.cube import space_time_cube
from geoheat.operators.range_join import BOUNDS, ZoneIndex
from geoheat.operators.validation import trip_points, trip_quarantine, valid_points, valid_points_and_times
from geoheat.operators.versions import first_rows, latest_rows
from geoheat.plans.hot_cells import ranked_cube, with_month
from geoheat.plans.hot_zones import hot_zone_counts, zone_shapes
from geoheat.plans.incremental import CURRENT_TRIP_SCHEMA
from geoheat.schemas import schema
from geoheat.session import in_bounded_tasks
from geoheat.sources.parts import read_parts, replace_parts, write_batch
from geoheat.sources.trips import TRIP_TABLE_COLUMNS

TRIP_LINE_SCHEMA = CURRENT_TRIP_SCHEMA
LATE_CUT = "72 hours"

MONTH_CUBE_SCHEMA = schema("batch_id BIGINT, month DATE, x INT, y INT, z INT, point_count BIGINT")
MONTH_RANK_SCHEMA = schema("month DATE, rank INT, x INT, y INT, z INT, z_score DOUBLE")
DAILY_SCHEMA = schema("pickup_date DATE, trips BIGINT")
FIRST_ARRIVAL_SCHEMA = schema(
    "trip_id BIGINT, file_id BIGINT, line_no BIGINT, pickup_datetime STRING, pickup_point STRING, "
    "fare_amount STRING, received_at TIMESTAMP_NTZ")


def trip_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Trip-line files (Parquet) landing in ``path``, oldest first, as a stream."""
    return (
        spark.readStream.schema(TRIP_LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_zone_counts(lines: DataFrame, zones: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep hot-zone counts of arriving lines against a static rectangle table.

    ``out_dir`` holds each batch's own counts; :func:`~geoheat.sources.parts.read_totals` adds them up.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(hot_zone_counts(batch, zones), out_dir, batch_id)
    return _start(lines.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_cube_counts(lines: DataFrame, out_dir: str, checkpoint: str, grid: Grid = DEFAULT_GRID,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the space-time cube of arriving lines, stored and read like the counts of :func:`start_zone_counts`."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(space_time_cube(valid_points_and_times(batch, keep=()), grid.bounds()), out_dir, batch_id)
    return _start(lines.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_trip_points(lines: DataFrame, points_dir: str, quarantine_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Type arriving lines into points, routing every rejected line to the quarantine with its reason."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        typed = trip_points(batch).where("valid").drop("valid")
        write_batch(typed, points_dir, batch_id)
        write_batch(trip_quarantine(batch), quarantine_dir, batch_id)
        batch.unpersist()
    return _start(lines.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_trip_dedup(lines: DataFrame, out_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Pass each trip on once, as its first arrival; later lines of a seen trip id are dropped.

    Within a batch the earliest line by (received_at, file_id, line_no) wins.  The trips
    that earlier batches passed on are the seen ones, so a restart forgets none.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        passed = read_parts(lines.sparkSession, out_dir, schema("batch_id BIGINT, trip_id BIGINT"))
        seen = passed.where(F.col("batch_id") < batch_id).select(F.col("trip_id").alias("seen"))
        first = first_rows(batch.select(*FIRST_ARRIVAL_SCHEMA.names))
        write_batch(first.join(seen, F.col("trip_id").eqNullSafe(F.col("seen")), "left_anti"), out_dir, batch_id)
    return _start(lines.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_trip_upsert(lines: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Merge arriving lines into the current trips by trip id (greatest arrival wins).

    A batch writes its own winning rows; :func:`read_current_trips` picks among the batches.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_rows(batch.select(*TRIP_TABLE_COLUMNS)), out_dir, batch_id)
    return _start(lines.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_daily_counts_late_cut(lines: DataFrame, out_dir: str, late_dir: str, checkpoint: str,
                                late_cut: str = LATE_CUT, trigger: dict | None = None) -> StreamingQuery:
    """Count valid pickups per calendar day; lines arriving over ``late_cut`` after pickup go to ``late_dir``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = valid_points_and_times(batch, keep=("trip_id", "file_id", "line_no", "received_at"))
        is_late = F.col("received_at") > F.col("pickup_ts") + F.expr(f"INTERVAL {late_cut}")
        write_batch(typed.where(is_late), late_dir, batch_id)
        days = typed.where(~is_late).groupBy(F.to_date("pickup_ts").alias("pickup_date"))
        write_batch(days.agg(F.count("*").alias("trips")), out_dir, batch_id)
    return _start(lines.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_hot_cells_by_month(lines: DataFrame, cube_dir: str, ranks_dir: str, checkpoint: str,
                             grid: Grid = DEFAULT_GRID, k: int = 50,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep each month's top ``k`` cells current; a batch re-ranks only the months it touches.

    Late lines simply land in their own month's cube, and that month's ranking
    is recomputed from its updated cube.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        new = space_time_cube(with_month(valid_points_and_times(batch, keep=())), grid.bounds(), ["month"])
        write_batch(new, cube_dir, batch_id)
        cubes = read_parts(lines.sparkSession, cube_dir, MONTH_CUBE_SCHEMA).where(F.col("batch_id") <= batch_id)
        touched = cubes.where(F.col("batch_id") == batch_id).select("month").distinct()
        cube = cubes.join(touched, "month", "left_semi").groupBy("month", "x", "y", "z").agg(
            F.sum("point_count").cast("bigint").alias("point_count"))
        replace_parts(ranked_cube(cube, ["month"], grid, k), ranks_dir, "month")
    return _start(lines.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_zone_hourly_watermarked(lines: DataFrame, zones: DataFrame, out_dir: str, checkpoint: str,
                                  delay: str = "2 hours", trigger: dict | None = None) -> StreamingQuery:
    """Count pickups per rectangle and pickup hour in event-time windows closed by a watermark.

    The watermark trails the latest pickup time seen by ``delay``; a window is
    written once the watermark passes its end, and lines for an already closed
    window are discarded by the state store.
    """
    folded = zone_shapes(zones).groupBy("rectangle", *BOUNDS).agg(F.count(F.lit(1)).alias("_mult"))
    index = ZoneIndex.build(folded)
    # Watermarks run on instants: the wall-clock pickup time is taken as if in UTC and the
    # window start back again, whatever the session's time zone.
    epoch, ts = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("pickup_ts")
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = ((days * 24 + F.hour(ts)) * 60 + F.minute(ts)) * 60 + F.second(ts)
    pts = (valid_points_and_times(lines, keep=())
           .withColumn("event_time", F.timestamp_seconds(seconds))
           .withWatermark("event_time", delay))
    counts = (
        index.match(pts)
        .groupBy(F.window("event_time", "1 hour"), "rectangle")
        .agg(F.sum("_mult").cast("bigint").alias("no_of_points"))
        .select((epoch + F.make_dt_interval(secs=F.unix_seconds("window.start"))).alias("hour_start"), "rectangle", "no_of_points")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _start(writer, checkpoint, trigger)


def read_points_output(spark: SparkSession, points_dir: str) -> DataFrame:
    """The typed points written so far by :func:`start_trip_points`."""
    return spark.read.parquet(points_dir).drop("batch_id")


def read_current_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per trip id, its latest arrival among the batches written by :func:`start_trip_upsert`."""
    return latest_rows(in_bounded_tasks(read_parts(spark, out_dir, CURRENT_TRIP_SCHEMA), "trip_id"))
