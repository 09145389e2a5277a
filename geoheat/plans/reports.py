"""Data-quality and delivery reports over raw trip lines, rectangle lines and trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.functions.parsing import with_point_and_time, with_time
from geoheat.operators.sketches import frequent_items
from geoheat.operators.validation import trip_points as typed_trip_points
from geoheat.operators.validation import checked_lines, rejected_lines, zone_bounds, zone_quarantine
from geoheat.operators.versions import latest_rows
from geoheat.sources.trips import TRIP_FIELDS, TRIP_TABLE_COLUMNS

LATE_AFTER_SECONDS = 7 * 24 * 3600
# File tables up to this many rows (three narrow columns) are broadcast to the line scan.
BROADCAST_MAX_FILES = 2_000_000


def trip_points(trips: DataFrame) -> DataFrame:
    """Every trip line typed: ``trip_id, file_id, line_no, pickup_ts, lon, lat, valid``."""
    return typed_trip_points(trips)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def trip_validation_quarantine(trips: DataFrame, output_path: str) -> DataFrame:
    """Trip lines set aside with the first reason they fail (missing_field, bad_point, bad_time).

    One pass over the lines writes two tables into a new folder: the rejected lines to
    ``kind=rejected`` and all others as typed points to ``kind=points``.
    """
    kind = F.when(F.col("reason").isNull(), F.lit("points")).otherwise(F.lit("rejected"))
    checked = checked_lines(trips).withColumn("kind", kind)
    checked.write.partitionBy("kind").parquet(output_path)
    written = trips.sparkSession.read.schema(checked.schema).parquet(output_path)
    return rejected_lines(written.where("kind = 'rejected'").drop("kind"))


def zone_validation_quarantine(zones: DataFrame, output_path: str) -> DataFrame:
    """Rectangle lines set aside as missing, malformed or inverted, written to the table ``rejected``."""
    return _written(zone_quarantine(zones), f"{output_path}/rejected")


def zone_shapes_report(zones: DataFrame) -> DataFrame:
    """Every rectangle line with its numeric bounds and status (ok, inverted, malformed, missing)."""
    return zone_bounds(zones)


def current_trips(trips: DataFrame) -> DataFrame:
    """One row per trip id: the latest arrival, ties by file then line, all raw columns unchanged."""
    return latest_rows(trips.select(*TRIP_TABLE_COLUMNS))


def trip_file_audit(files: DataFrame, trips: DataFrame) -> DataFrame:
    """Per delivered file: lines, distinct line numbers, rejected lines and pickups outside its period.

    The file periods are joined to the lines on ``file_id``: broadcast when the
    file table has at most ``BROADCAST_MAX_FILES`` rows (counted first),
    otherwise left to the planner's own size estimate (a shuffled join for a
    large file table); then everything is one aggregation per file.
    """
    lines = with_point_and_time(
        trips.select("file_id", "line_no", "pickup_point", "pickup_datetime"),
        "pickup_point", "pickup_datetime", "_lon", "_lat", "_ts")
    rejected = (F.col("pickup_point").isNull() | F.col("pickup_datetime").isNull()
                | F.col("_lon").isNull() | F.col("_ts").isNull())
    periods = files.select("file_id", "period_start", "period_end")
    if periods.limit(BROADCAST_MAX_FILES + 1).count() <= BROADCAST_MAX_FILES:
        periods = F.broadcast(periods)
    ts = F.col("_ts")
    outside = ts.isNotNull() & F.col("period_start").isNotNull() & F.col("period_end").isNotNull() & (
        (ts < F.col("period_start")) | (ts >= F.col("period_end")))
    per_file = lines.join(periods, "file_id", "left").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("line_no").alias("distinct_lines"),
        F.sum(rejected.cast("bigint")).alias("rejected"),
        F.sum(outside.cast("bigint")).alias("out_of_period"),
        F.min(ts).alias("min_pickup"),
        F.max(ts).alias("max_pickup"),
    )
    zero = F.lit(0).cast("bigint")
    return files.select("file_id", "file_name", "file_kind").join(per_file, "file_id", "left").select(
        "file_id", "file_name", "file_kind",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
          for c in ("row_count", "distinct_lines", "rejected", "out_of_period")],
        "min_pickup", "max_pickup",
    )


def trip_repeat_report(trips: DataFrame) -> DataFrame:
    """Trips delivered more than once: rows, distinct lines, distinct versions, files, first and last arrival.

    A version is a distinct combination of the eight raw fields, NULL counting as a value.
    """
    version = F.xxhash64(F.to_json(F.struct(*TRIP_FIELDS)))
    repeated = trips.groupBy("trip_id").count().where("count > 1").select("trip_id")
    return (
        trips.join(repeated, "trip_id", "left_semi")
        .select("trip_id", "file_id", "line_no", "received_at", version.alias("version"))
        .groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(F.struct("file_id", "line_no")).alias("lines"),
            F.countDistinct("version").alias("versions"),
            F.countDistinct("file_id").alias("files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def late_arrival_report(trips: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per pickup month: lines, lines arriving over a week after pickup, and the largest delay in seconds."""
    df = with_time(trips.select("received_at", "pickup_datetime"), "pickup_datetime", "pickup_ts")
    lateness = F.timestamp_diff("SECOND", F.col("pickup_ts"), F.col("received_at"))
    return (
        df.where(F.col("pickup_ts").isNotNull())
        .select(F.trunc(F.to_date("pickup_ts"), "month").alias("month"), lateness.alias("lateness"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum((F.col("lateness") > late_after_seconds).cast("bigint")).alias("late_rows"),
            F.max("lateness").cast("bigint").alias("max_lateness_seconds"),
        )
    )


def heavy_hitter_pickup_points(trips: DataFrame, support: float = 0.01) -> DataFrame:
    """Raw pickup point texts holding at least 1% of all trip lines, with their line counts."""
    return frequent_items(trips, "pickup_point", support).select(
        F.col("item").alias("pickup_point"), "approx_rows")
