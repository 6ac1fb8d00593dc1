"""Stream sources, the run loop, and idempotent per-batch sinks.

Sources read landed Parquet files with a declared schema; files are taken in
arrival order, all that have landed as one batch unless ``max_files_per_trigger``
bounds it. ``run_until_caught_up``
processes everything available and stops (``availableNow``), recording
progress in the checkpoint folder so the next run resumes where this one
stopped.

Sinks write each micro-batch to ``<root>/batch=<id>`` with overwrite. Spark
replays an uncommitted batch with the same id and the same rows, so a replay
rewrites the same folder: output is exactly-once even though the write and the
checkpoint commit are separate steps. Final tables are ordinary aggregations
over those folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from starmart.sources.schemas import CUSTOMER_UPDATES, FACT_SALES


def parquet_stream(spark: SparkSession, source: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``source``, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def order_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, source, FACT_SALES, max_files_per_trigger)


def change_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, source, CUSTOMER_UPDATES, max_files_per_trigger)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        handler: Callable[[DataFrame, int], None], output_mode: str = "append",
                        name: str | None = None) -> StreamingQuery:
    """Process every available input with ``handler`` per micro-batch, then stop.

    State that grows with the input, such as the orders seen so far, lies in
    RocksDB on the executors' disks instead of their memory, unless the session
    names another state store. A query that resumes keeps the store it began with.
    """
    writer = (stream.writeStream.foreachBatch(handler)
              .outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    conf = stream.sparkSession.conf
    chosen = conf.get(STATE_STORE, None)
    if chosen is None:
        conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        if chosen is None:
            conf.unset(STATE_STORE)
    query.awaitTermination()
    return query


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed batch's output."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All per-batch outputs under ``root`` (with their ``batch`` id); empty when none exist yet."""
    with_batch = StructType(schema.fields + [StructField("batch", LongType())])
    try:
        return spark.read.schema(with_batch).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], with_batch)


def latest_rows(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """The row from the latest batch for each key, as an aggregation (no per-key window)."""
    values = [c for c in snapshots.columns if c not in keys and c != "batch"]
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("_row")
    return snapshots.groupBy(*keys).agg(latest).select(*keys, "_row.*")
