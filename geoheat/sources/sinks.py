"""Result writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


#: Spark's CSV writer trims text otherwise.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_ordered_csv(df: DataFrame, path: str, order: Sequence[Column | str],
                      columns: Sequence[str] | None = None) -> None:
    """Overwrite ``path`` with one headerless CSV part holding the rows in ``order``.

    Results are bounded (one row per zone, or the top cells), so they are moved
    into one partition and sorted there; the sort keys are dropped only after
    that, which keeps the order intact.  Text containing commas is quoted.
    """
    single = df.repartition(1).sortWithinPartitions(*order)
    if columns is not None:
        single = single.select(*columns)
    single.write.mode("overwrite").option("header", "false").options(**EXACT_TEXT).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result table as Parquet."""
    df.write.mode(mode).parquet(path)
