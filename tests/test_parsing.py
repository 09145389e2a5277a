"""Parsing of point, time and rectangle text, including malformed forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geoheat.functions.parsing import with_point, with_rectangle, with_time

# Point, time and rectangle texts below are made up for the test, malformed ones on purpose.
POINTS = [
    ("(-73.985,40.755)", (-73.985, 40.755)),
    ("-73.98,40.75", (-73.98, 40.75)),
    ("( -73.980, 40.750 )", (-73.98, 40.75)),
    ("(-73.9,40.7,1.0)", (-73.9, 40.7)),        # parts after the second are ignored
    ("(abc,40.7)", None),
    ("(-73.9)", None),
    ("(NaN,40.71)", None),
    ("(Infinity,40.7)", None),
    ("(,)", None),
    ("N/A", None),
    ("(-73.98 40.75)", None),
    ("", None),
    ("(1.5d,2)", None),
    ("(1e999,2)", None),
    ("(0x10,2)", None),
    (None, None),
]

TIMES = [
    ("2009-01-15 13:00:00", dt.datetime(2009, 1, 15, 13, 0, 0)),
    (" 2009-01-15 13:00:00 ", dt.datetime(2009, 1, 15, 13, 0, 0)),
    ("2012-02-29 23:59:59", dt.datetime(2012, 2, 29, 23, 59, 59)),
    ("2009-01-01 00:10:00", dt.datetime(2009, 1, 1, 0, 10, 0)),
    ("2009-02-30 01:00:00", None),
    ("2010-04-31 10:00:00", None),
    ("2009-01-15 24:00:00", None),
    ("2009-01-15 12:61:00", None),
    ("01/12/2009 17:23", None),
    ("2009-01-15T13:00:00", None),
    ("NULL", None),
    ("", None),
    (None, None),
]

RECTANGLES = [
    ("-73.9,40.7,-73.8,40.8", "ok", (-73.9, 40.7, -73.8, 40.8)),
    ("-73.9, 40.7, -73.8, 40.8", "ok", (-73.9, 40.7, -73.8, 40.8)),
    ("-73.9,40.7,-73.8,40.8,1", "ok", (-73.9, 40.7, -73.8, 40.8)),
    ("2,2,2,2", "ok", (2.0, 2.0, 2.0, 2.0)),
    ("2,2,0,0", "inverted", (2.0, 2.0, 0.0, 0.0)),
    ("0,5,1,4", "inverted", (0.0, 5.0, 1.0, 4.0)),
    ("1,2,3", "malformed", None),
    ("a,b,c,d", "malformed", None),
    ("NaN,40.7,-73.9,40.8", "malformed", None),
    ("1 2 3 4", "malformed", None),
    ("", "missing", None),
    ("   ", "missing", None),
    (None, "missing", None),
]


def test_points(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(POINTS)], "i INT, p STRING")
    got = {r.i: (r.lon, r.lat) for r in with_point(df, "p").collect()}
    for i, (_, want) in enumerate(POINTS):
        assert got[i] == (want if want is not None else (None, None)), POINTS[i]


def test_times(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TIMES)], "i INT, t STRING")
    out = with_time(df, "t", "ts")
    assert dict(out.dtypes)["ts"] == "timestamp_ntz"
    got = {r.i: r.ts for r in out.collect()}
    for i, (_, want) in enumerate(TIMES):
        assert got[i] == want, TIMES[i]


def test_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2009-03-08 02:30:00",)], "t STRING")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        value = with_time(df, "t", "ts").select(F.dayofmonth("ts").alias("d"), F.hour("ts").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (value.d, value.h) == (8, 2)


@pytest.mark.parametrize("text,status,bounds", RECTANGLES)
def test_rectangles(spark, text, status, bounds):
    df = spark.createDataFrame([(text,)], "rectangle STRING")
    r = with_rectangle(df).first()
    assert r.status == status
    got = (r.min_lon, r.min_lat, r.max_lon, r.max_lat)
    assert got == (bounds if bounds is not None else (None, None, None, None))
    assert r.rectangle == text


def test_parse_runs_once_per_row(spark):
    """A filter on parsed values must not copy the regular expression into a pushed-down predicate."""
    df = spark.createDataFrame([("(-73.9,40.7)",)], "p STRING")
    plan = with_point(df, "p").where("lon > -74")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") == 2
