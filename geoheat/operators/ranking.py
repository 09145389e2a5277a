"""Ordering, top-k and dense 1-based positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoheat.session import checkpointed


def hot_order(score: str = "z_score") -> list[Column]:
    """Hot-spot order: score descending, then x descending, y ascending, z descending."""
    return [F.desc(score), F.desc("x"), F.asc("y"), F.desc("z")]


def cold_order(score: str = "z_score") -> list[Column]:
    """Cold-spot order: score ascending with the same tie-break as :func:`hot_order`."""
    return [F.asc(score), F.desc("x"), F.asc("y"), F.desc("z")]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k.

    ``orderBy`` followed by ``limit`` plans as a top-k (``TakeOrderedAndProject``):
    each task keeps only its best ``k`` rows, and only ``k`` rows are numbered.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | Column,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1 within the group.

    With a literal ``k`` Spark inserts a partial per-group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    limit = F.lit(k) if isinstance(k, int) else k
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= limit)


# A result known to have at most this many rows may be numbered by one task.
SINGLE_TASK_ROWS = 1_000_000


def with_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                   max_rows: int | None = None) -> DataFrame:
    """Number every row 1..N in ``order``.

    When the caller can bound the result (``max_rows``, e.g. the number of zone
    texts or window cells) and the bound is at most ``SINGLE_TASK_ROWS``, one
    ordered window numbers the rows.  Otherwise they are numbered without moving
    all rows into one task, as follows.

    Rows are range-partitioned and sorted on the order, then each row's place in
    its partition comes from ``monotonically_increasing_id`` (partition index in
    the upper bits, place in the lower 33 bits).  That numbered table is
    checkpointed, so the per-partition counts and the rows agree, and a broadcast
    of one cumulative offset per partition turns local places into global ones.
    ``order`` must be a total order for the positions to be deterministic.
    """
    if max_rows is not None and max_rows <= SINGLE_TASK_ROWS:
        return df.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = checkpointed(ranged.withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_id"), 33)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("int"))
        .drop("_part", "_offset", "_row_id")
    )
