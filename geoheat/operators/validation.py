"""Typing and checking of raw trip lines and rectangle lines.

Trip lines carry the raw text fields of a ``;``-delimited trip record
(``pickup_datetime``, ``pickup_point``, ...) plus whatever identity columns the
source provides (``trip_id``, ``file_id``, ``line_no``, ``received_at`` for
delivered files).  All checks are column expressions, so validation is a narrow
projection fused into the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.parsing import RECTANGLE_BOUNDS, with_point, with_point_and_time, with_rectangle, with_time

TRIP_ID_COLUMNS = ("trip_id", "file_id", "line_no")

# Reasons a trip line is set aside, in the order they are checked.
MISSING_FIELD = "missing_field"
BAD_POINT = "bad_point"
BAD_TIME = "bad_time"

# Zone line statuses; lines with status ok or inverted have valid bounds.
ZONE_OK = "ok"
ZONE_INVERTED = "inverted"
ZONE_MALFORMED = "malformed"
ZONE_MISSING = "missing"

ZONE_BOUND_COLUMNS = RECTANGLE_BOUNDS

__all__ = [
    "with_point", "with_time", "trip_points", "valid_points", "valid_points_and_times",
    "checked_lines", "rejected_lines", "usable_points", "trip_quarantine", "zone_bounds", "usable_zones", "zone_quarantine",
    "strict_trip_lines", "strict_zone_lines", "fail_on",
]


def _present(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [n for n in names if n in df.columns]


def trip_points(
    lines: DataFrame,
    point_col: str = "pickup_point",
    time_col: str = "pickup_datetime",
    keep: Sequence[str] = TRIP_ID_COLUMNS,
) -> DataFrame:
    """One row per trip line with ``pickup_ts``, ``lon``, ``lat`` and ``valid``.

    ``valid`` is true exactly when the point and the time both parsed.  Rows are
    never dropped or deduplicated here; exact copies stay copies.
    """
    df = lines.select(*_present(lines, list(keep) + [point_col, time_col]))
    df = with_point_and_time(df, point_col, time_col)
    valid = F.col("lon").isNotNull() & F.col("pickup_ts").isNotNull()
    return df.select(*_present(df, keep), "pickup_ts", "lon", "lat", valid.alias("valid"))


def valid_points(lines: DataFrame, point_col: str = "pickup_point",
                 keep: Sequence[str] = TRIP_ID_COLUMNS) -> DataFrame:
    """Trip lines whose point is valid, with ``lon`` and ``lat``; times are not read."""
    df = with_point(lines.select(*_present(lines, keep), point_col), point_col)
    return df.where(F.col("lon").isNotNull()).select(*_present(df, keep), "lon", "lat")


def valid_points_and_times(
    lines: DataFrame,
    point_col: str = "pickup_point",
    time_col: str = "pickup_datetime",
    keep: Sequence[str] = TRIP_ID_COLUMNS,
) -> DataFrame:
    """Trip lines whose point and time are both valid, with ``pickup_ts``, ``lon``, ``lat``."""
    return trip_points(lines, point_col, time_col, keep).where("valid").drop("valid")


def unusable_reason(check_time: bool = True) -> Column:
    """The first reason why a typed trip line can't be used: ``missing_field``, ``bad_point`` or ``bad_time``, else NULL."""
    missing = F.col("pickup_point").isNull()
    if check_time:
        missing = missing | F.col("pickup_datetime").isNull()
    reason = F.when(missing, F.lit(MISSING_FIELD)).when(F.col("lon").isNull(), F.lit(BAD_POINT))
    return reason.when(F.col("pickup_ts").isNull(), F.lit(BAD_TIME)) if check_time else reason


def checked_lines(lines: DataFrame, keep: Sequence[str] = TRIP_ID_COLUMNS, check_time: bool = True) -> DataFrame:
    """Every trip line typed, with the first ``reason`` why the analyses cannot use it, or NULL.

    The raw texts are kept only of lines with a reason.  Without ``check_time`` times are
    neither read nor checked, as in analyses of points alone.
    """
    ids = _present(lines, keep)
    df = with_point_and_time(lines.select(*ids, "pickup_datetime", "pickup_point"), "pickup_point",
                             "pickup_datetime" if check_time else None)
    df = df.withColumn("reason", unusable_reason(check_time))
    raw = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("pickup_datetime", "pickup_point")]
    return df.select(*ids, *raw, *(["pickup_ts"] if check_time else []), "lon", "lat", "reason")


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The lines of :func:`checked_lines` that have a reason, with their raw texts."""
    return checked.where("reason is not null").drop("pickup_ts", "lon", "lat")


def usable_points(checked: DataFrame) -> DataFrame:
    """The lines of :func:`checked_lines` without a reason, as typed points."""
    return checked.where("reason is null").drop("pickup_datetime", "pickup_point", "reason")


def trip_quarantine(lines: DataFrame, keep: Sequence[str] = TRIP_ID_COLUMNS,
                    check_time: bool = True) -> DataFrame:
    """Trip lines the analyses cannot use, each with the first reason it fails; copies give one row each."""
    return rejected_lines(checked_lines(lines, keep, check_time))


def zone_bounds(zones: DataFrame, text_col: str = "rectangle",
                keep: Sequence[str] = ("zone_line",)) -> DataFrame:
    """One row per rectangle line with its four numeric bounds and a status.

    The raw text is kept unchanged: it is the zone's identity and sort key.
    """
    df = zones.select(*_present(zones, keep), F.col(text_col).alias("rectangle"))
    return with_rectangle(df, "rectangle").select(
        *_present(zones, keep), "rectangle", *ZONE_BOUND_COLUMNS, "status")


def usable_zones(zones: DataFrame, keep: Sequence[str] = ("zone_line",)) -> DataFrame:
    """Rectangle lines that can contain a point: status ``ok`` (inverted ones contain nothing)."""
    return zone_bounds(zones, keep=keep).where(F.col("status") == ZONE_OK).drop("status")


def zone_quarantine(zones: DataFrame) -> DataFrame:
    """Rectangle lines that are missing, malformed or inverted, with that reason."""
    return (
        zone_bounds(zones)
        .where(F.col("status") != ZONE_OK)
        .select(*_present(zones, ["zone_line"]), "rectangle", F.col("status").alias("reason"))
    )


def fail_on(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """Make any row where ``bad`` holds fail the query with ``message``.

    The check sits in a filter, so it runs on every row as the data streams
    through and cannot be pruned away.
    """
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def _where(df: DataFrame, names: Sequence[str]) -> Column:
    ident = [F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in _present(df, names)]
    return F.concat_ws(":", *ident) if ident else F.lit("?")


def strict_trip_lines(lines: DataFrame, check_time: bool) -> DataFrame:
    """Trip lines that fail the query on the first NULL or malformed pickup point (and time).

    The returned rows are the input lines unchanged.
    """
    df = with_point_and_time(lines, "pickup_point", "pickup_datetime" if check_time else None,
                             "_lon", "_lat", "_ts")
    bad_point = F.col("_lon").isNull()
    what = F.lit("pickup point")
    bad = bad_point
    if check_time:
        bad = bad_point | F.col("_ts").isNull()
        what = F.when(bad_point, what).otherwise(F.lit("pickup time"))
    message = F.concat(F.lit("malformed "), what, F.lit(" in trip line "), _where(lines, ("file_id", "line_no")))
    return fail_on(df, bad, message).select(*lines.columns)


def strict_zone_lines(zones: DataFrame) -> DataFrame:
    """Rectangle lines that fail the query on the first NULL or malformed rectangle."""
    df = with_rectangle(zones.select(*zones.columns), "rectangle").withColumnRenamed("status", "_status")
    bad = F.col("_status").isin(ZONE_MISSING, ZONE_MALFORMED)
    message = F.concat(F.lit("malformed rectangle in zone line "), _where(zones, ("zone_line",)))
    return fail_on(df, bad, message).select(*zones.columns)
