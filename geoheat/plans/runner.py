"""File-to-file runs of the two analyses and a runner for a list of named tasks.

The runs read trip lines as headerless ``;``-delimited text and rectangles one
per line, write rejected lines with their reason next to the result, and
write the result as one ordered, headerless CSV part.  The result is
materialised (and, in strict mode, checked) before its folder is touched, so a
failed run leaves no partial output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.functions.grid import DEFAULT_GRID, Grid
from geoheat.operators.validation import (
    TRIP_ID_COLUMNS,
    checked_lines,
    rejected_lines,
    strict_trip_lines,
    strict_zone_lines,
    usable_points,
    zone_quarantine,
)
from geoheat.plans.hot_cells import DEFAULT_TOP_K, hot_cells
from geoheat.plans.hot_zones import hot_zone_counts
from geoheat.schemas import schema
from geoheat.session import checkpointed
from geoheat.sources.sinks import write_ordered_csv
from geoheat.sources.trips import read_trip_lines_csv
from geoheat.sources.zones import read_zone_lines_csv

HOT_ZONE_TASK = "hotzoneanalysis"
HOT_CELL_TASK = "hotcellanalysis"
TASK_MARKER = "analysis"
TASK_RESULT_SCHEMA = schema("task_index INT, task_name STRING, output_path STRING, rows_written BIGINT")


def parsed_once(trips: DataFrame, check_time: bool = True) -> DataFrame:
    """Trip lines checked and written as narrow typed rows, which results and reports then share."""
    return checkpointed(checked_lines(trips, (*TRIP_ID_COLUMNS, "source_file"), check_time), "checked-lines")


def written_result(result: DataFrame, output_path: str, order: Sequence[str], columns: Sequence[str],
                   checked: DataFrame | None = None, zones: DataFrame | None = None) -> DataFrame:
    """Write a result as one ordered CSV part, report the lines it left out, and return it.

    The CSV replaces ``output_path/result``.  Unusable lines of ``checked`` trip lines and of
    ``zones`` go to ``rejected/trip_lines`` and ``rejected/zone_lines`` beside it, with their reason.
    """
    result = checkpointed(result, "result")
    _write_rejects(checked, zones, f"{output_path}/rejected")
    write_ordered_csv(result, f"{output_path}/result", order, columns)
    return result


def _write_rejects(checked: DataFrame | None, zones: DataFrame | None, path: str | None) -> None:
    if path is None:
        return
    if checked is not None:
        rejected_lines(checked).write.mode("overwrite").parquet(f"{path}/trip_lines")
    if zones is not None:
        zone_quarantine(zones).write.mode("overwrite").parquet(f"{path}/zone_lines")


def run_hot_zone_analysis(spark: SparkSession, trips_path: str, zones_path: str, output_path: str,
                          rejects_path: str | None = None, strict: bool = False) -> int:
    """Count points per rectangle from text files and write ``rectangle, no_of_points`` in text order.

    Returns the number of rows written.  With ``strict`` the first malformed
    point or rectangle fails the run before anything is written.
    """
    trips = read_trip_lines_csv(spark, trips_path)
    zones = read_zone_lines_csv(spark, zones_path)
    if strict:
        trips, zones = strict_trip_lines(trips, check_time=False), strict_zone_lines(zones)
    checked = parsed_once(trips, check_time=False)
    result = checkpointed(hot_zone_counts(None, zones, points=usable_points(checked)))
    _write_rejects(None if strict else checked, None if strict else zones, rejects_path)
    write_ordered_csv(result, output_path, [F.asc("rectangle")], ["rectangle", "no_of_points"])
    return result.count()


def run_hot_cell_analysis(spark: SparkSession, trips_path: str, output_path: str,
                          rejects_path: str | None = None, strict: bool = False,
                          grid: Grid = DEFAULT_GRID, k: int = DEFAULT_TOP_K) -> int:
    """Rank cells by Gi* from a trip text file and write the top ``k`` as ``x, y, z`` in rank order."""
    trips = read_trip_lines_csv(spark, trips_path)
    if strict:
        trips = strict_trip_lines(trips, check_time=True)
    checked = parsed_once(trips)
    result = checkpointed(hot_cells(usable_points(checked), grid, k))
    _write_rejects(None if strict else checked, None, rejects_path)
    write_ordered_csv(result, output_path, [F.asc("rank")], ["x", "y", "z"])
    return result.count()


@dataclass
class Task:
    index: int
    name: str
    paths: list[str] = field(default_factory=list)


def parse_tasks(args: list[str]) -> tuple[str, list[Task]]:
    """Split ``[output_prefix, task, path..., task, path..., ...]`` into tasks.

    Any argument containing ``analysis`` (in any case) starts a task; the
    arguments up to the next task are its paths.
    """
    if not args:
        raise ValueError("expected an output prefix followed by tasks")
    prefix, rest = args[0], args[1:]
    tasks: list[Task] = []
    for arg in rest:
        if TASK_MARKER in arg.lower():
            tasks.append(Task(len(tasks), arg))
        elif tasks:
            tasks[-1].paths.append(arg)
        else:
            raise ValueError(f"path {arg!r} given before any task")
    return prefix, tasks


def run_tasks(spark: SparkSession, args: list[str]) -> DataFrame:
    """Run the tasks of an argument list in order, task i writing to the prefix with i appended.

    ``hotzoneanalysis`` takes a trips path and a rectangles path, ``hotcellanalysis``
    a trips path (names compared ignoring case).  An unknown task or a wrong
    number of paths stops the run with an error at that task; earlier outputs
    stay written.  Returns one row per completed task.
    """
    prefix, tasks = parse_tasks(args)
    done = []
    for task in tasks:
        out = f"{prefix}{task.index}"
        name = task.name.lower()
        if name == HOT_ZONE_TASK:
            if len(task.paths) != 2:
                raise ValueError(f"task {task.index} ({task.name}) needs a trips path and a rectangles path")
            rows = run_hot_zone_analysis(spark, task.paths[0], task.paths[1], out, f"{out}_rejected")
        elif name == HOT_CELL_TASK:
            if len(task.paths) != 1:
                raise ValueError(f"task {task.index} ({task.name}) needs exactly one trips path")
            rows = run_hot_cell_analysis(spark, task.paths[0], out, f"{out}_rejected")
        else:
            raise ValueError(f"unknown task {task.name!r} at position {task.index}")
        done.append((task.index, task.name, out, rows))
    return spark.createDataFrame(done, TASK_RESULT_SCHEMA)
