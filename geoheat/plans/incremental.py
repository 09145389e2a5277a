"""Incremental jobs: apply delivered trip files exactly once each.

A run takes all files that no earlier run applied, in one Spark job.  What a file adds goes
to the file's own partition of the stored table; once all are written, the files are
recorded as applied.  A run that stops before that is done again and replaces the same
partitions, so a file is never counted twice or skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.functions.grid import DEFAULT_GRID, Grid
from geoheat.functions.parsing import with_point_and_time
from geoheat.operators.cube import space_time_cube
from geoheat.operators.validation import valid_points, valid_points_and_times
from geoheat.operators.versions import latest_rows
from geoheat.plans.hot_zones import hot_zone_counts
from geoheat.schemas import schema
from geoheat.session import checkpointed, in_bounded_tasks, shuffled_in_bounded_tasks
from geoheat.sources.parts import read_parts, read_totals, replace_parts
from geoheat.sources.trips import TRIP_TABLE_COLUMNS

APPLIED_SCHEMA = schema("file_id BIGINT")
CUBE_SCHEMA = schema("x INT, y INT, z INT, point_count BIGINT")
ZONE_COUNT_SCHEMA = schema("rectangle STRING, no_of_points BIGINT")
TYPED_TRIP_SCHEMA = schema(
    "trip_id BIGINT, file_id BIGINT, line_no BIGINT, pickup_ts TIMESTAMP_NTZ, lon DOUBLE, lat DOUBLE, "
    "received_at TIMESTAMP_NTZ")
CURRENT_TRIP_SCHEMA = schema(
    "trip_id BIGINT, file_id BIGINT, line_no BIGINT, vendor_id STRING, pickup_datetime STRING, "
    "dropoff_datetime STRING, passenger_count STRING, trip_distance STRING, pickup_point STRING, "
    "dropoff_point STRING, fare_amount STRING, received_at TIMESTAMP_NTZ")


def apply_new_files(files: DataFrame, lines: DataFrame, derive: Callable[[DataFrame], DataFrame], state_dir: str,
                    max_files: int | None = None) -> str:
    """Store ``derive(lines)`` of the files not applied yet, and return the folder of the stored rows.

    ``derive`` keeps ``file_id``.  ``max_files`` takes only the first files by
    ``delivered_at`` and id.  Files and lines without an id are left out.
    """
    applied = read_parts(lines.sparkSession, f"{state_dir}/applied", APPLIED_SCHEMA)
    new = files.where("file_id is not null").join(applied, "file_id", "left_anti")
    new = new.groupBy("file_id").agg(F.min("delivered_at").alias("delivered_at"))
    if max_files is not None:
        new = new.orderBy("delivered_at", "file_id").limit(max_files)
    new = checkpointed(new.select("file_id"), "new-files")
    first, last = new.agg(F.min("file_id"), F.max("file_id")).first()
    if first is not None:
        # The range reaches the scan, which skips parts that hold only files applied before.
        arrived = lines.where(F.col("file_id").between(first, last)).join(new, "file_id", "left_semi")
        with shuffled_in_bounded_tasks(lines):
            replace_parts(derive(arrived), f"{state_dir}/rows", "file_id")
        new.write.mode("append").parquet(f"{state_dir}/applied")
    return f"{state_dir}/rows"


def typed_lines(lines: DataFrame) -> DataFrame:
    """The lines typed, exact copies (same file and line) loaded once."""
    unique = lines.dropDuplicates(["file_id", "line_no"])
    df = with_point_and_time(unique, "pickup_point", "pickup_datetime")
    return df.select(*TYPED_TRIP_SCHEMA.names)


def merge_cube(files: DataFrame, lines: DataFrame, state_dir: str, grid: Grid = DEFAULT_GRID,
               max_files: int | None = None) -> DataFrame:
    """Bring the stored space-time cube up to date and return it: ``x, y, z, point_count``."""
    def cells(arrived: DataFrame) -> DataFrame:
        return space_time_cube(valid_points_and_times(arrived, keep=("file_id",)), grid.bounds(), ["file_id"])
    return read_totals(lines.sparkSession, apply_new_files(files, lines, cells, state_dir, max_files), CUBE_SCHEMA)


def merge_zone_counts(files: DataFrame, lines: DataFrame, zones: DataFrame, state_dir: str,
                      max_files: int | None = None) -> DataFrame:
    """Bring the stored hot-zone counts up to date and return them: ``rectangle, no_of_points``."""
    def counts(arrived: DataFrame) -> DataFrame:
        return hot_zone_counts(None, zones, ["file_id"], points=valid_points(arrived, keep=("file_id",)))
    rows = apply_new_files(files, lines, counts, state_dir, max_files)
    return read_totals(lines.sparkSession, rows, ZONE_COUNT_SCHEMA)


def current_trips(lines: DataFrame, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Apply each new file's lines as upserts and return one row per trip id, the latest arrival.

    Files are known by their lines; looking for new ones reads no other column of old
    lines.  Only the latest new row of each trip is stored.
    """
    files = lines.select("file_id", F.lit(None).alias("delivered_at"))
    latest = lambda arrived: latest_rows(arrived.select(*TRIP_TABLE_COLUMNS))
    rows = apply_new_files(files, lines, latest, state_dir, max_files)
    return latest_rows(in_bounded_tasks(read_parts(lines.sparkSession, rows, CURRENT_TRIP_SCHEMA), "trip_id"))


def ingest_trips(files: DataFrame, lines: DataFrame, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Store each delivered file's typed lines once and return the whole typed trip table."""
    rows = apply_new_files(files, lines, typed_lines, state_dir, max_files)
    return read_parts(lines.sparkSession, rows, TYPED_TRIP_SCHEMA)
