"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("geoheat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="geoheat-tests-"))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def trip_rows(points, times=None, start_id=1):
    """Trip-table rows from points and times (file 1, consecutive lines)."""
    rows = []
    for i, p in enumerate(points):
        t = times[i] if times is not None else "2009-01-15 10:00:00"
        rows.append((start_id + i, 1, start_id + i, "VTS", t, t, "1", "1.0", p, p, "5.0", None))
    return rows


TRIP_DDL = ("trip_id BIGINT, file_id BIGINT, line_no BIGINT, vendor_id STRING, pickup_datetime STRING, "
            "dropoff_datetime STRING, passenger_count STRING, trip_distance STRING, pickup_point STRING, "
            "dropoff_point STRING, fare_amount STRING, received_at TIMESTAMP_NTZ")


@pytest.fixture
def make_trips(spark):
    def make(points, times=None):
        return spark.createDataFrame(trip_rows(points, times), TRIP_DDL)
    return make


@pytest.fixture
def make_zones(spark):
    def make(texts):
        return spark.createDataFrame([(i + 1, "z.csv", t) for i, t in enumerate(texts)],
                                     "zone_line BIGINT, zone_file STRING, rectangle STRING")
    return make
