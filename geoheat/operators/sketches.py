"""Frequent values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.session import checkpointed


def frequent_items(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``support`` of all rows: ``item, approx_rows``.

    Counts are exact: each task counts its own rows before the shuffle, so a
    frequent value costs one row per task.  NULL rows count towards all rows but
    are never an item.
    """
    counts = df.groupBy(F.col(column).cast("string").alias("item")).agg(F.count(F.lit(1)).alias("approx_rows"))
    counts = checkpointed(counts, "value-counts")
    total = counts.agg(F.coalesce(F.sum("approx_rows"), F.lit(0))).scalar()
    return counts.where(F.col("item").isNotNull() & (F.col("approx_rows") >= F.lit(support) * total))
