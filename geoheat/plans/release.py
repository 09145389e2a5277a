"""Release each pickup month's trips, zone counts and hot cells, redoing only months that changed.

The current trips of a month have a digest, stored with the month's summary.  A run works
out the digests of all months and redoes those that differ: months with new or amended
trips, and months that an amended trip left.  The summary is written last, so a run that
stops before it is done again next time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.functions.grid import DEFAULT_GRID, Grid
from geoheat.functions.parsing import with_point_and_time
from geoheat.operators.validation import unusable_reason
from geoheat.operators.versions import latest_rows
from geoheat.plans.hot_cells import DEFAULT_TOP_K, hot_cells_by, with_month
from geoheat.plans.hot_zones import hot_zone_counts
from geoheat.schemas import schema
from geoheat.session import checkpointed
from geoheat.sources.parts import read_parts
from geoheat.sources.sinks import EXACT_TEXT
from geoheat.sources.trips import TRIP_FIELDS, TRIP_TABLE_COLUMNS

SUMMARY_SCHEMA = schema(
    "trips BIGINT, zones BIGINT, zone_points BIGINT, hottest_zone STRING, hot_cells INT, top_x INT, top_y INT, "
    "top_z INT, digest BIGINT, month DATE")


def _replace_months(rows: DataFrame, path: str, sep: str = ",") -> None:
    """Write rows as headerless text to one folder per month, replacing only those months."""
    rows.write.mode("overwrite").partitionBy("month").options(
        partitionOverwriteMode="dynamic", sep=sep, header="false", **EXACT_TEXT).csv(path)


def monthly_hotspot_release(trips: DataFrame, zones: DataFrame, release_dir: str, grid: Grid = DEFAULT_GRID,
                            k: int = DEFAULT_TOP_K) -> DataFrame:
    """Bring the release in ``release_dir`` up to date and return one row per month with trips.

    Only the current version of each trip counts.  The folder holds ``trips`` (fields in
    delivery order, ``;``-delimited), ``zones`` (rectangle and points, in text order) and
    ``cells`` (x, y, z by rank), each with a folder per month, and ``rejected``: the current
    versions that cannot be used, with the reason.
    """
    current = latest_rows(trips.select(*TRIP_TABLE_COLUMNS))
    typed = with_point_and_time(current, "pickup_point", "pickup_datetime").withColumn("reason", unusable_reason())
    typed = checkpointed(with_month(typed), "current-trips")
    typed.where("reason is not null").select(*TRIP_TABLE_COLUMNS, "reason").write.mode("overwrite").parquet(
        f"{release_dir}/rejected")
    usable = typed.where("reason is null")
    shapes = zones.agg(F.bit_xor(F.xxhash64("rectangle")) + F.sum(F.xxhash64("rectangle") % (1 << 31))).scalar()
    fields = F.xxhash64("trip_id", *[F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in TRIP_FIELDS])
    months = usable.groupBy("month").agg(F.count("*").alias("trips"), F.bit_xor(fields).alias("digest"))
    months = months.withColumn("digest", F.xxhash64("digest", F.coalesce(shapes, F.lit(0))))
    known = read_parts(trips.sparkSession, f"{release_dir}/months", SUMMARY_SCHEMA).select(
        "month", F.col("trips").alias("old_trips"), F.col("digest").alias("old_digest"))
    changed = months.join(known, "month", "full").where(
        ~F.coalesce((F.col("trips") == F.col("old_trips")) & (F.col("digest") == F.col("old_digest")), F.lit(False))
        & (F.coalesce("trips", "old_trips") > 0))
    changed = checkpointed(changed.select("month", F.coalesce("trips", F.lit(0)).alias("trips"), "digest"), "changed-months")
    if not changed.isEmpty():
        _redo(usable.join(F.broadcast(changed.select("month")), "month"), changed, zones, release_dir, grid, k)
    result = read_parts(trips.sparkSession, f"{release_dir}/months", SUMMARY_SCHEMA).where("trips > 0")
    return result.select("month", *[c for c in SUMMARY_SCHEMA.names if c not in ("month", "digest")])


def _redo(trips: DataFrame, changed: DataFrame, zones: DataFrame, release_dir: str, grid: Grid, k: int) -> None:
    """Replace the files and the summary of the changed months; ``trips`` are theirs."""
    points = trips.select("month", "pickup_ts", "lon", "lat")
    counts = checkpointed(hot_zone_counts(None, zones, ["month"], points=points), "month-zones")
    cells = checkpointed(hot_cells_by(points, ["month"], grid, k), "month-cells")
    _replace_months(trips.select("month", *TRIP_FIELDS).hint("rebalance", "month"), f"{release_dir}/trips", ";")
    # A month's zones and cells are bounded by the rectangles and by k.
    in_order = lambda rows, order: rows.repartition("month").sortWithinPartitions("month", order)
    _replace_months(in_order(counts, "rectangle").select("month", "rectangle", "no_of_points"), f"{release_dir}/zones")
    _replace_months(in_order(cells, "rank").select("month", "x", "y", "z"), f"{release_dir}/cells")
    by_zone = counts.groupBy("month").agg(
        F.count("*").alias("zones"), F.sum("no_of_points").alias("zone_points"),
        F.min_by("rectangle", F.struct(-F.col("no_of_points"), F.col("rectangle"))).alias("hottest_zone"))
    by_cell = cells.groupBy("month").agg(
        F.count("*").cast("int").alias("hot_cells"), *[F.min_by(c, "rank").alias(f"top_{c}") for c in ("x", "y", "z")])
    summary = changed.join(by_zone, "month", "left").join(by_cell, "month", "left")
    summary = summary.fillna(0, ["zones", "zone_points", "hot_cells"]).select(*SUMMARY_SCHEMA.names)
    for row in changed.where("trips = 0").collect():  # months that their last trip left
        for name, columns in (("trips", list(TRIP_FIELDS)), ("zones", ["rectangle"]), ("cells", ["x"])):
            none = trips.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in columns))
            none.write.mode("overwrite").csv(f"{release_dir}/{name}/month={row['month']}")
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(
        f"{release_dir}/months")
