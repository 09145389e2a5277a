"""Choosing one version of each keyed record among repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("received_at", "file_id", "line_no")


def _pick(df: DataFrame, key: str, order: Sequence[str], latest: bool) -> DataFrame:
    others = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*order, *others)
    chosen = F.max(packed) if latest else F.min(packed)
    return (
        df.groupBy(key)
        .agg(chosen.alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in (*order, *others)])
        .select(*df.columns)
    )


def latest_rows(df: DataFrame, key: str = "trip_id", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the greatest by ``order`` (latest arrival, then file, then line).

    Implemented as an aggregate of the whole row packed behind its ordering
    fields, so it is reduced inside each task before the shuffle: a key
    repeated millions of times costs one row per task, not one giant group.
    Exact copies are identical, so it does not matter which one survives.
    """
    return _pick(df, key, order, latest=True)


def first_rows(df: DataFrame, key: str = "trip_id", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the smallest by ``order`` (the first arrival)."""
    return _pick(df, key, order, latest=False)
