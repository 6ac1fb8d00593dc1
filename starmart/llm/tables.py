"""Tables that jobs write between their steps, in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The characters that separate words: the space and the ASCII controls from tab to carriage return.
WORD_BREAK = "[\\x20\\x09-\\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``; a temporary folder only where neither that nor a checkpoint folder is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="starmart-shared-")
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


_listed: ContextVar[list[str] | None] = ContextVar("listed", default=None)


@contextmanager
def listed_tables() -> Iterator[list[str]]:
    """The folders that ``saved`` writes within the block, oldest first."""
    before = _listed.set([])
    try:
        yield _listed.get()
    finally:
        _listed.reset(before)


def keep_newest(spark: SparkSession, listed: list[str]) -> None:
    """Deletes all tables of a ``listed_tables`` block but the newest, which must not need the others any more."""
    for folder in listed[:-1]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    del listed[:-1]


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and read back, so that later steps neither recompute it nor depend on one executor's disk."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    if (listed := _listed.get()) is not None:
        listed.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")
