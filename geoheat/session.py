"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_TASKS_KEY = "spark.sql.shuffle.partitions"
#: Rows that one task should sort or aggregate, about.
TASK_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job state are written there so that any executor (and a
    restarted driver) can read them.  The setting is required; machine-local
    temporary folders are never used as a fallback.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by the cluster"
        )
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared folder for one job's tables."""
    return f"{shared_dir(spark)}/geoheat/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the input
    once (a checkpoint of an unpersisted plan computes it twice), and the table
    read back gives the planner exact sizes and column pruning.  A lost
    executor then recomputes nothing before this point.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _tasks(rows: DataFrame) -> int:
    return -(-rows.count() // TASK_ROWS)


@contextmanager
def shuffled_in_bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Run the jobs inside with enough shuffle partitions for ``rows``, then restore the session's number."""
    conf = rows.sparkSession.conf
    before = conf.get(SHUFFLE_TASKS_KEY)
    conf.set(SHUFFLE_TASKS_KEY, str(max(int(before), _tasks(rows))))
    try:
        yield
    finally:
        conf.set(SHUFFLE_TASKS_KEY, before)


def in_bounded_tasks(rows: DataFrame, key: str) -> DataFrame:
    """The rows dealt by ``key`` to more tasks where the session's shuffle partitions would be too large."""
    tasks = _tasks(rows)
    return rows.repartition(tasks, key) if tasks > int(rows.sparkSession.conf.get(SHUFFLE_TASKS_KEY)) else rows
