"""Trip lines: headerless ``;``-delimited text records, fields by position.

Field 1 is the pickup time and field 5 the pickup point; the full record layout
is ``TRIP_FIELDS``.  Delivered trip tables (Parquet) carry the same fields as
named text columns plus the line's identity: ``trip_id``, ``file_id``,
``line_no`` and ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The positional fields of a trip record, in order.
TRIP_FIELDS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_point",
    "dropoff_point",
    "fare_amount",
)

TRIP_LINE_SCHEMA = StructType([StructField(f, StringType(), True) for f in TRIP_FIELDS])

TRIP_TABLE_COLUMNS = ("trip_id", "file_id", "line_no", *TRIP_FIELDS, "received_at")


def read_trip_lines_csv(spark: SparkSession, path: str, with_source: bool = True) -> DataFrame:
    """Read headerless ``;``-delimited trip text into the positional fields.

    Every field stays text, so nothing is lost before validation.  Short lines
    get NULL for their missing fields and extra fields are ignored
    (``PERMISSIVE`` mode).  With ``with_source`` the file each line came from is
    kept in ``source_file`` for quarantine reports.
    """
    df = (
        spark.read.schema(TRIP_LINE_SCHEMA)
        .option("sep", ";")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivered trip table (Parquet) with identity columns and text fields."""
    return spark.read.parquet(path)


def write_trip_lines_csv(lines: DataFrame, path: str) -> None:
    """Write trip lines as headerless ``;``-delimited text in the positional layout."""
    (
        lines.select(*TRIP_FIELDS)
        .write.mode("overwrite")
        .option("sep", ";")
        .option("header", "false")
        .csv(path)
    )
