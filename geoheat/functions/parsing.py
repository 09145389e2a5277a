"""Turning raw trip and rectangle text into typed values.

Parsing is done with one anchored regular expression per field, whose groups
capture the number texts, followed by a single ``try_cast``.  The parsed values
are produced by :func:`computed_once`, so every later test and filter reads a
column instead of a copy of the regular expression: the optimizer may push
filters below plain projections by inlining their expressions, but never below
a generator's output.  Everything is native Spark and runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A finite decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  Forms a plain cast would
# also accept, such as "NaN", "Infinity", "1.5d" or hexadecimal, do not match.
NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

# A point after every parenthesis is removed: two numbers separated by a comma,
# white space around each allowed, anything after a second comma ignored.
POINT_PATTERN = rf"(?s)^\s*({NUMBER})\s*,\s*({NUMBER})\s*(?:,.*)?$"

# A rectangle: four numbers separated by commas, anything after a fourth comma ignored.
RECTANGLE_PATTERN = (
    rf"(?s)^\s*({NUMBER})\s*,\s*({NUMBER})\s*,\s*({NUMBER})\s*,\s*({NUMBER})\s*(?:,.*)?$"
)

# The only accepted timestamp layout, yyyy-MM-dd HH:mm:ss on a 24-hour clock,
# with surrounding white space allowed.
TIMESTAMP_PATTERN = r"(?s)^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """True for a finite double (false for NULL, NaN and infinities)."""
    return F.coalesce(F.abs(_col(c)) < F.lit(float("inf")), F.lit(False))


def point_text(c: Column | str) -> Column:
    """Point text with every parenthesis removed."""
    return F.translate(_col(c), "()", "")


def point_number(c: Column | str, group: int) -> Column:
    """Coordinate ``group`` (1 = lon, 2 = lat) of a point text as DOUBLE, NULL when it does not parse."""
    return F.regexp_extract(point_text(c), POINT_PATTERN, group).try_cast("double")


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as wall-clock TIMESTAMP_NTZ, NULL when malformed.

    Impossible dates (30 February, 31 April), hour 24, minute or second 60 and
    any other layout give NULL.  The value never depends on the session time zone.
    """
    return F.regexp_extract(_col(c), TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    The values come out of a one-element ``inline`` generator.  Filters on them
    stay above it, so an expensive parse is never duplicated into a pushed-down
    predicate.
    """
    if not columns:
        return df
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in columns.items()]))))


def _point_columns(lon: str, lat: str) -> tuple[Column, Column]:
    a, b = f"_{lon}_raw", f"_{lat}_raw"
    ok = finite(a) & finite(b)
    return F.when(ok, F.col(a)), F.when(ok, F.col(b))


def with_point(df: DataFrame, text_col: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add ``lon`` and ``lat`` from a point text such as ``(-73.98,40.75)``.

    Both are NULL unless the first two comma parts are finite numbers; parts
    after the second are ignored and NULL text gives NULL.
    """
    return with_point_and_time(df, text_col, None, lon, lat)


def with_time(df: DataFrame, text_col: str, out: str = "pickup_ts") -> DataFrame:
    """Add a TIMESTAMP_NTZ column parsed from ``yyyy-MM-dd HH:mm:ss`` text."""
    return computed_once(df, {out: parse_timestamp(text_col)})


def with_point_and_time(df: DataFrame, point_col: str, time_col: str | None,
                        lon: str = "lon", lat: str = "lat", ts: str = "pickup_ts") -> DataFrame:
    """Add ``lon``, ``lat`` (and ``ts`` when ``time_col`` is given) in one parsing step."""
    a, b = f"_{lon}_raw", f"_{lat}_raw"
    parsed = {a: point_number(point_col, 1), b: point_number(point_col, 2)}
    if time_col is not None:
        parsed[ts] = parse_timestamp(time_col)
    lon_c, lat_c = _point_columns(lon, lat)
    return computed_once(df, parsed).withColumn(lon, lon_c).withColumn(lat, lat_c).drop(a, b)


RECTANGLE_BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")


def with_rectangle(df: DataFrame, text_col: str = "rectangle") -> DataFrame:
    """Add ``min_lon, min_lat, max_lon, max_lat`` and ``status`` from rectangle text.

    ``status`` is ``missing`` for NULL or blank text, ``malformed`` when there
    are fewer than four comma parts or one of the first four is not a finite
    number (bounds NULL then), ``inverted`` when a minimum exceeds its maximum,
    else ``ok``.  Zero width or height is ``ok``.
    """
    raw = [f"_{b}_raw" for b in RECTANGLE_BOUNDS]
    df = computed_once(df, {
        name: F.regexp_extract(_col(text_col), RECTANGLE_PATTERN, i + 1).try_cast("double")
        for i, name in enumerate(raw)
    })
    all_ok = finite(raw[0])
    for name in raw[1:]:
        all_ok = all_ok & finite(name)
    df = df.withColumn("_rect_ok", all_ok)
    for name, bound in zip(raw, RECTANGLE_BOUNDS):
        df = df.withColumn(bound, F.when(F.col("_rect_ok"), F.col(name)))
    text = _col(text_col)
    status = (
        F.when(text.isNull() | (F.regexp_replace(text, r"\s", "") == ""), F.lit("missing"))
        .when(~F.col("_rect_ok"), F.lit("malformed"))
        .when((F.col("min_lon") > F.col("max_lon")) | (F.col("min_lat") > F.col("max_lat")), F.lit("inverted"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("status", status).drop(*raw, "_rect_ok")
