"""Rectangle lines: one ``minLon,minLat,maxLon,maxLat`` text per line.

The whole line is the zone's text and identity, so it is read as plain text.  A blank line
is a line too: validation reports it as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.sources.sinks import EXACT_TEXT

def read_zone_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read rectangle lines exactly as written, blank ones included, with their source file."""
    return spark.read.text(path).select(F.col("value").alias("rectangle"), F.col("_metadata.file_path").alias("source_file"))


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a rectangle table (Parquet) with ``zone_line``, ``zone_file`` and ``rectangle``."""
    return spark.read.parquet(path)


def write_zone_lines_csv(zones: DataFrame, path: str) -> None:
    """Write rectangle texts one per line, unquoted."""
    (
        zones.select("rectangle")
        .write.mode("overwrite")
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", "")
        .options(**EXACT_TEXT)
        .csv(path)
    )
