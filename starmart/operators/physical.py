"""Physical-strategy helpers: size-checked broadcasts and lineage cuts.

Broadcasting is decided by a count, not by a guess: a side is broadcast only
when it holds at most ``max_rows`` rows, otherwise the join is left to a
shuffle join (sort-merge, with adaptive execution splitting skewed partitions).

``materialize`` cuts lineage before a table is read more than once, using a
reliable checkpoint under the session's ``spark.checkpoint.dir`` so a lost
executor never forces a recomputation from the fact table. Without a
checkpoint folder it falls back to a disk-backed cache; every operator that
reads a materialized table twice is deterministic, so a recomputed partition
is identical.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import DEFAULTS


def checkpoint_dir(df: DataFrame) -> str | None:
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None and folder:
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (reliable checkpoint, or disk cache)."""
    if checkpoint_dir(df):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def broadcast_if_small(df: DataFrame, max_rows: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast of ``df`` only when a count proves it has at most ``max_rows`` rows.

    ``source`` is a table that ``df`` was derived from without adding rows
    (a filter or aggregation of it); counting a Parquet source reads only its
    footers, and its row count bounds ``df``'s. Without a source, pass a
    materialized ``df``, or counting it computes it twice.
    """
    bound = DEFAULTS.max_broadcast_rows if max_rows is None else max_rows
    counted = df if source is None else source
    if counted.count() <= bound:
        return F.broadcast(df)
    return df


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Join a fact-sized table to a dimension-sized one, broadcasting the latter when proven small."""
    return large.join(broadcast_if_small(small, max_rows, source), on, how)


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """The results of steps that don't need each other, run at once.

    Each step starts Spark jobs of its own; while one's last tasks run, the
    other cores work on another's. If a step fails, its error is raised once the others have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [started.result() for started in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]
