"""Tables kept as one partition per delivered file or stream batch.

A step writes only its own partition and replaces it when it is done again, so a restart
neither loses nor double counts a line.  Totals and current versions are worked out on reading.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a stream batch's rows, in place of those of an earlier attempt."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def replace_parts(rows: DataFrame, path: str, key: str) -> None:
    """Write rows to one partition per value of ``key``, replacing only the partitions that have rows."""
    rows.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        key).parquet(path)


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all partitions, with the columns of ``schema``; none before the first is written."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_totals(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The last column of ``schema`` summed over all partitions, per value of the others."""
    *keys, value = schema.names
    return read_parts(spark, path, schema).groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
