"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and a folder holding the tables as Parquet
(``taxi_trips.parquet``, ``zone_rects.parquet``, ``trip_files.parquet``,
``study_windows.parquet``) and returns the lazy result DataFrame.  They are
thin: the work is in :mod:`geoheat.plans`, which takes DataFrames and can be
fed from any source.  Jobs that write files or keep state take the folder for them;
without one they use a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoheat.functions.grid import DEFAULT_GRID
from geoheat.operators.validation import usable_points
from geoheat.session import scratch_path
from geoheat.plans import hot_cells as hc
from geoheat.plans import hot_zones as hz
from geoheat.plans import coverage, demand, density, incremental, models, release, reports, strict, trends
from geoheat.plans.runner import parsed_once, written_result
from geoheat.plans.sql_analyses import sql_hot_cells as _sql_hot_cells
from geoheat.plans.sql_analyses import sql_hot_zones as _sql_hot_zones

TRIPS = "taxi_trips"
ZONES = "zone_rects"
FILES = "trip_files"
WINDOWS = "study_windows"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _trips(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, TRIPS)


def _zones(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, ZONES)


def _folder(spark: SparkSession, name: str, path: str | None) -> str:
    return path or scratch_path(spark, name)


# Hot zones ---------------------------------------------------------------

def hot_zone_analysis(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    checked, zones = parsed_once(_trips(spark, tables_dir), check_time=False), _zones(spark, tables_dir)
    return written_result(
        hz.counted_zones(usable_points(checked), zones), _folder(spark, "hot_zone_analysis", output_dir),
        ["pos"], ["rectangle", "no_of_points"], checked, zones)


def hot_zone_analysis_all_zones(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return written_result(
        hz.hot_zone_analysis_all_zones(_trips(spark, tables_dir), _zones(spark, tables_dir)),
        _folder(spark, "hot_zone_analysis_all_zones", output_dir), ["pos"], ["rectangle", "no_of_points"])


def hot_zone_analysis_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strict.hot_zone_analysis_strict(_trips(spark, tables_dir), _zones(spark, tables_dir))


def dropoff_hot_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.dropoff_hot_zones(_trips(spark, tables_dir), _zones(spark, tables_dir))


def hot_zones_current_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.hot_zones_current_trips(_trips(spark, tables_dir), _zones(spark, tables_dir))


def hot_zones_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.hot_zones_per_month(_trips(spark, tables_dir), _zones(spark, tables_dir))


def zone_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.zone_daily_counts(_trips(spark, tables_dir), _zones(spark, tables_dir))


def zone_hour_of_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.zone_hour_of_day_counts(_trips(spark, tables_dir), _zones(spark, tables_dir))


def top_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.top_zones(_trips(spark, tables_dir), _zones(spark, tables_dir))


def zone_point_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.zone_point_pairs(_trips(spark, tables_dir), _zones(spark, tables_dir))


def zone_od_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.zone_od_flows(_trips(spark, tables_dir), _zones(spark, tables_dir))


def intersecting_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.intersecting_zone_pairs(_zones(spark, tables_dir))


def zone_overlap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.zone_overlap_groups(_zones(spark, tables_dir))


def duplicate_zone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.duplicate_zone_report(_zones(spark, tables_dir))


def monthly_zone_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.monthly_zone_rank_changes(_trips(spark, tables_dir), _zones(spark, tables_dir))


def zones_around_hot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.zones_around_hot_cells(_trips(spark, tables_dir), _zones(spark, tables_dir))


def approx_hot_zones_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.approx_hot_zones_sampled(_trips(spark, tables_dir), _zones(spark, tables_dir))


def sql_hot_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sql_hot_zones(spark, _trips(spark, tables_dir), _zones(spark, tables_dir))


# Hot cells ---------------------------------------------------------------

def hot_cell_analysis(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    checked = parsed_once(_trips(spark, tables_dir))
    return written_result(
        hc.hot_cells(usable_points(checked)), _folder(spark, "hot_cell_analysis", output_dir),
        ["rank"], ["x", "y", "z"], checked)


def hot_cell_analysis_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strict.hot_cell_analysis_strict(_trips(spark, tables_dir))


def hot_cells_ranked_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.hot_cells_ranked_all(_trips(spark, tables_dir))


def cold_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.cold_cells(_trips(spark, tables_dir))


def significant_hot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.significant_hot_cells(_trips(spark, tables_dir))


def simple_z_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.simple_z_scores(_trips(spark, tables_dir))


def gi_star_uncorrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.gi_star_uncorrected(_trips(spark, tables_dir))


def hot_cells_day_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.hot_cells_day_of_year(_trips(spark, tables_dir))


def hot_cells_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.hot_cells_by_hour(_trips(spark, tables_dir))


def hot_cells_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.hot_cells_per_month(_trips(spark, tables_dir))


def hot_cell_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.hot_cell_persistence(_trips(spark, tables_dir))


def hot_cells_per_study_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.hot_cells_per_study_window(_trips(spark, tables_dir), table(spark, tables_dir, WINDOWS))


def window_point_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.window_point_coverage(_trips(spark, tables_dir), table(spark, tables_dir, WINDOWS))


def dropoff_hot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.dropoff_hot_cells(_trips(spark, tables_dir))


def hot_cells_current_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.hot_cells_current_trips(_trips(spark, tables_dir))


def full_grid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.full_grid_scores(_trips(spark, tables_dir))


def hot_cell_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.hot_cell_clusters(_trips(spark, tables_dir))


def point_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.point_grid_cells(_trips(spark, tables_dir))


def point_day_of_year_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.point_day_of_year_cells(_trips(spark, tables_dir))


def space_time_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.pickup_cube(_trips(spark, tables_dir))


def grid_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.cube_moments(_trips(spark, tables_dir))


def neighbourhood_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.cube_neighbourhoods(_trips(spark, tables_dir))


def cell_neighbour_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.cube_neighbour_pairs(_trips(spark, tables_dir))


def cell_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.cell_daily_series(_trips(spark, tables_dir))


def cube_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.cube_rollup(_trips(spark, tables_dir))


def cell_od_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.cell_od_flows(_trips(spark, tables_dir))


def approx_cell_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.approx_cell_count_quantiles(_trips(spark, tables_dir))


def approx_distinct_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hc.approx_distinct_per_month(_trips(spark, tables_dir))


def sql_hot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sql_hot_cells(spark, _trips(spark, tables_dir), DEFAULT_GRID)


def gi_star_permutation_pvalues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.gi_star_permutation_pvalues(_trips(spark, tables_dir))


def cell_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.cell_demand_forecast(_trips(spark, tables_dir))


def pickup_cluster_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.pickup_cluster_centres(_trips(spark, tables_dir))


# Changes over time --------------------------------------------------------

def square_hourly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.square_hourly_balance(_trips(spark, tables_dir))


def pickup_surge_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.pickup_surge_days(_trips(spark, tables_dir))


def hot_cell_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.hot_cell_revision_report(_trips(spark, tables_dir))


def emerging_hot_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.emerging_hot_squares(_trips(spark, tables_dir))


# Demand and coverage --------------------------------------------------------

def nearest_zone_for_unzoned_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.nearest_zone_for_unzoned_pickups(_trips(spark, tables_dir), _zones(spark, tables_dir))


def zone_cover_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.zone_cover_selection(_trips(spark, tables_dir), _zones(spark, tables_dir))


def pickup_density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return density.pickup_density_clusters(_trips(spark, tables_dir))


def shareable_trip_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.shareable_trip_pairs(_trips(spark, tables_dir))


def square_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.square_peak_load(_trips(spark, tables_dir))


def equal_demand_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.equal_demand_squares(_trips(spark, tables_dir))


def clustering_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.clustering_by_distance(_trips(spark, tables_dir))


def hot_cold_cells_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.hot_cold_cells_corrected(_trips(spark, tables_dir))


def monthly_hotspot_release(spark: SparkSession, tables_dir: str, release_dir: str | None = None) -> DataFrame:
    return release.monthly_hotspot_release(
        _trips(spark, tables_dir), _zones(spark, tables_dir), _folder(spark, "monthly_hotspot_release", release_dir))


# Trip lines and files ----------------------------------------------------

def trip_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_points(_trips(spark, tables_dir))


def trip_validation_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return reports.trip_validation_quarantine(
        _trips(spark, tables_dir), _folder(spark, "trip_validation", output_dir))


def zone_validation_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return reports.zone_validation_quarantine(
        _zones(spark, tables_dir), _folder(spark, "zone_validation", output_dir))


def zone_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_shapes_report(_zones(spark, tables_dir))


def trip_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_file_audit(table(spark, tables_dir, FILES), _trips(spark, tables_dir))


def trip_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_repeat_report(_trips(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrival_report(_trips(spark, tables_dir))


def heavy_hitter_pickup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.heavy_hitter_pickup_points(_trips(spark, tables_dir))


# Incremental file-by-file jobs -------------------------------------------
# Pass a fixed ``state_dir`` to resume a previous run.

def cube_incremental_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return incremental.merge_cube(
        table(spark, tables_dir, FILES), _trips(spark, tables_dir),
        _folder(spark, "cube_incremental_merge", state_dir))


def zone_counts_incremental_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return incremental.merge_zone_counts(
        table(spark, tables_dir, FILES), _trips(spark, tables_dir), _zones(spark, tables_dir),
        _folder(spark, "zone_counts_incremental_merge", state_dir))


def trip_upsert_latest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return incremental.current_trips(
        _trips(spark, tables_dir), _folder(spark, "trip_upsert_latest", state_dir))


def trip_ingest_incremental(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return incremental.ingest_trips(
        table(spark, tables_dir, FILES), _trips(spark, tables_dir),
        _folder(spark, "trip_ingest_incremental", state_dir))
