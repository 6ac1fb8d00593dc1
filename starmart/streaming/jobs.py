"""Streaming loads and running aggregates over the order-line and CRM feeds.

Each job takes a streaming DataFrame, an output root and a checkpoint folder,
processes everything available, and returns its final table as a batch
DataFrame. Stopping and restarting at any point, or replaying input already
read, leaves the same final table:

* per-batch outputs are keyed by batch id (see ``feeds``), so a replay rewrites
  its own output;
* keyed aggregates (daily sales, weekly country rates, latest CRM state, customers' running value) are stateful streaming aggregations in update mode: Spark's
  state store holds one row per key and each batch upserts the keys it
  changed; the final table is each key's latest row;
* hourly product demand hands the sums of hours still open from batch to batch,
  so the result does not depend on how the stream was cut into batches;
* deduplication across batches (alerted orders, a customer's orders, repeated change events) uses
  ``dropDuplicates`` in the state store, and the curated order lines look up
  the rows already loaded, so a replayed batch finds its own earlier writes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.utils import AnalysisException

from starmart.config import DEFAULTS
from starmart.functions import days_between, ratio, week_start
from starmart.operators.physical import join_small, materialize
from starmart.operators.star_joins import customer_countries
from starmart.plans.publish import CURATED_FACT, collapse_copies, lines_not_in, with_order_month
from starmart.sources.schemas import CUSTOMER_ATTRIBUTES, FACT_SALES
from starmart.streaming.feeds import batch_folder, latest_rows, read_batches, run_until_caught_up, write_batch

MONEY_TOTAL = DecimalType(38, 2)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


# Curated order lines ------------------------------------------------------------------------

def _read_curated(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(CURATED_FACT).parquet(target)
    except AnalysisException:
        return None


def merge_new_lines(batch: DataFrame, target: str) -> None:
    """Append the batch's lines that the curated table lacks, one row per business combination.

    Copies inside the batch collapse to the earliest load time. Rows are arranged
    by month first, so that not every task writes a file for every month.
    """
    existing = _read_curated(batch.sparkSession, target)
    rows = with_order_month(collapse_copies(batch)) if existing is None else lines_not_in(batch, existing)
    rows.hint("rebalance", F.col("order_month")).write.mode("append").partitionBy("order_month").parquet(target)


def incremental_fact_load(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep a curated order-line table free of double writes and re-sent lines.

    The stream arrives in load order, so the first copy of a line carries its
    earliest load time; late lines are merged however late they arrive.
    Returns the curated table without its partition column.
    """
    spark = stream.sparkSession
    run_until_caught_up(stream, checkpoint, lambda b, _id: merge_new_lines(b, target))
    curated = _read_curated(spark, target)
    if curated is None:
        return _empty(spark, FACT_SALES)
    return curated.select(*[f.name for f in FACT_SALES.fields])


# Daily sales with a lateness allowance -------------------------------------------------------

def on_time(allowed_days: int = 7):
    """A line is on time when dated and loaded before midnight ``allowed_days + 1`` days after its order day."""
    deadline = F.date_add(F.col("order_date"), allowed_days + 1).cast("timestamp_ntz")
    return F.col("order_date").isNotNull() & (F.col("loaded_at") < deadline)


def daily_partials(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
                 F.sum("sales_amount").cast(MONEY_TOTAL).alias("revenue")))


def streaming_daily_sales(stream: DataFrame, root: str, checkpoint: str, allowed_days: int = 7) -> DataFrame:
    """Daily lines, units and revenue of on-time lines; later lines go to ``<root>/late``.

    A stateful aggregation per order day (state bounded by the calendar) in
    update mode upserts the days each micro-batch changed into
    ``<root>/daily``; a second query appends the lines that missed the
    allowance to the side output. Whether a line is on time depends only on
    its own dates, so the result does not depend on how the stream is cut.
    """
    spark = stream.sparkSession
    ok = F.coalesce(on_time(allowed_days), F.lit(False))
    daily_root, late_root = os.path.join(root, "daily"), os.path.join(root, "late")
    run_until_caught_up(daily_partials(stream.where(ok)), os.path.join(checkpoint, "daily"),
                        lambda b, i: write_batch(b, daily_root, i), output_mode="update")
    run_until_caught_up(stream.where(~ok), os.path.join(checkpoint, "late"),
                        lambda b, i: write_batch(b, late_root, i))
    schema = daily_partials(_empty(spark, FACT_SALES)).schema
    return latest_rows(read_batches(spark, daily_root, schema), ["order_date"])


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """The side output of lines that missed the lateness allowance."""
    return read_batches(spark, os.path.join(root, "late"), FACT_SALES).drop("batch")


# Late order alerts ----------------------------------------------------------------------------

def _late_order_partials(lines: DataFrame, sla_days: int) -> DataFrame:
    days = days_between("order_date", "shipping_date")
    late = _late(lines, sla_days)
    return (late.groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("late_lines"), F.max(days).cast("int").alias("max_days_to_ship"),
                 F.min("loaded_at").alias("first_alert_at")))


def _late(lines: DataFrame, sla_days: int) -> DataFrame:
    days = days_between("order_date", "shipping_date")
    return lines.where(days.isNotNull() & (days > sla_days))


def streaming_late_order_alerts(stream: DataFrame, root: str, checkpoint: str,
                                sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    """Alert once per order with a line shipped more than ``sla_days`` after ordering.

    Two queries read the late lines: one writes per-batch totals per order,
    the other deduplicates order numbers in Spark's state store and writes each
    order's first sighting to ``<root>/alerts`` once, so a restart neither
    re-alerts nor misses an order. The returned table totals every late line
    per alerted order.
    """
    spark = stream.sparkSession
    partial_root, alert_root = os.path.join(root, "late_orders"), os.path.join(root, "alerts")
    late = _late(stream, sla_days)
    run_until_caught_up(late, os.path.join(checkpoint, "totals"),
                        lambda b, i: write_batch(_late_order_partials(b, sla_days), partial_root, i))
    first_seen = (late.dropDuplicates(["order_number"])
                  .select("order_number", F.col("loaded_at").alias("alerted_at")))
    run_until_caught_up(first_seen, os.path.join(checkpoint, "alerts"),
                        lambda b, i: write_batch(b, alert_root, i))
    schema = _late_order_partials(_empty(spark, FACT_SALES), sla_days).schema
    partials = read_batches(spark, partial_root, schema)
    return (partials.groupBy("order_number")
            .agg(F.sum("late_lines").cast("long").alias("late_lines"),
                 F.max("max_days_to_ship").cast("int").alias("max_days_to_ship"),
                 F.min("first_alert_at").alias("first_alert_at")))


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """Orders alerted so far, one row each, with the load time of the line that raised the alert."""
    schema = StructType([StructField("order_number", StringType()), StructField("alerted_at", TimestampNTZType())])
    return read_batches(spark, os.path.join(root, "alerts"), schema)


# Weekly late-line rate per country (stream-static join) ----------------------------------------

def streaming_country_weekly_sla(stream: DataFrame, customers: DataFrame, root: str, checkpoint: str,
                                 sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    """Weekly late-line rate per customer country, joining each streamed line to the static dimension.

    The static side is the customer dimension collapsed to (key, country) with
    its record count, broadcast when a count proves it small; the stateful
    aggregation per (country, week) keeps state bounded by countries times
    weeks and upserts the changed cells each micro-batch.
    """
    spark = stream.sparkSession
    countries = customer_countries(customers)
    days = days_between("order_date", "shipping_date")

    def weekly(lines: DataFrame) -> DataFrame:
        dated = lines.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
        joined = join_small(dated, countries, "customer_key", source=customers)
        copies = F.col("_customer_rows")
        return (joined.groupBy("country", week_start("order_date").alias("week_start"))
                .agg(F.sum(copies).cast("long").alias("lines"),
                     F.sum(F.when(days > sla_days, copies).otherwise(0)).cast("long").alias("late_lines")))

    out = os.path.join(root, "weekly")
    run_until_caught_up(weekly(stream), checkpoint, lambda b, i: write_batch(b, out, i), output_mode="update")
    cells = latest_rows(read_batches(spark, out, weekly(_empty(spark, FACT_SALES)).schema), ["country", "week_start"])
    return cells.withColumn("late_rate", ratio("late_lines", "lines", 6))


# Hourly product demand --------------------------------------------------------------------------

def _hourly(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("product_key", F.window("loaded_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
                 F.sum("sales_amount").cast(MONEY_TOTAL).alias("revenue"))
            .select("product_key", F.col("w.start").alias("window_start"), "lines", "units", "revenue"))


def _hour_totals(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("product_key", "window_start")
            .agg(F.sum("lines").cast("long").alias("lines"), F.sum("units").cast("long").alias("units"),
                 F.sum("revenue").cast(MONEY_TOTAL).alias("revenue")))


def streaming_product_hourly_units(stream: DataFrame, root: str, checkpoint: str,
                                   allowed_lateness: str = "1 hour") -> DataFrame:
    """Lines, units and revenue per product in tumbling hours of load time.

    Each micro-batch is reduced to one row per product and hour, so a hot
    product is aggregated before its rows meet. An hour is complete once the
    latest hour seen is ``allowed_lateness`` past its end; it is then written
    to ``<root>/complete``, once. Each batch reads only the sums of the hours that
    the one before left open, from ``<root>/open``. Lines that come later still go
    to ``<root>/late`` and count in the returned table, which covers every line.
    """
    spark = stream.sparkSession
    schema = _hourly(_empty(spark, FACT_SALES)).schema
    still_open, late, complete = (os.path.join(root, part) for part in ("open", "late", "complete"))
    ends = F.col("window_start") + F.expr(f"interval 1 hour + interval {allowed_lateness}")

    def left_open(batch_id: int) -> DataFrame:
        return spark.read.schema(schema).parquet(batch_folder(still_open, batch_id)) if batch_id >= 0 else _empty(spark, schema)

    def ended_by(hour) -> Column:
        return F.lit(False) if hour is None else ends <= F.lit(hour)

    def handle(batch: DataFrame, batch_id: int) -> None:
        hours, earlier = materialize(_hourly(batch)), left_open(batch_id - 1)
        before = earlier.agg(F.max("window_start")).first()[0]  # the latest hour seen is always open
        latest = max((h for h in (before, hours.agg(F.max("window_start")).first()[0]) if h is not None), default=None)
        write_batch(hours.where(ended_by(before)), late, batch_id)
        sums = materialize(_hour_totals(earlier.unionByName(hours.where(~ended_by(before)))))
        write_batch(sums.where(ended_by(latest)), complete, batch_id)
        write_batch(sums.where(~ended_by(latest)), still_open, batch_id)

    run_until_caught_up(stream, checkpoint, handle)
    last = read_batches(spark, still_open, schema).agg(F.max("batch")).first()[0]
    written = read_batches(spark, complete, schema).unionByName(read_batches(spark, late, schema)).drop("batch")
    return _hour_totals(written.unionByName(left_open(-1 if last is None else last)))


def completed_hours(spark: SparkSession, root: str) -> DataFrame:
    """The feed of hourly windows, each written once, when it was complete."""
    return read_batches(spark, os.path.join(root, "complete"), _hourly(_empty(spark, FACT_SALES)).schema)


def late_hours(spark: SparkSession, root: str) -> DataFrame:
    """What arrived for hours already written as complete, per batch."""
    return read_batches(spark, os.path.join(root, "late"), _hourly(_empty(spark, FACT_SALES)).schema)


# Latest CRM state per customer ------------------------------------------------------------------

def _latest_state(events: DataFrame) -> DataFrame:
    record = F.struct("change_id", F.lower("op").alias("op"), "changed_at", *CUSTOMER_ATTRIBUTES)
    return (events.dropDuplicates(["change_id"])
            .groupBy("customer_key")
            .agg(F.max_by(record, F.struct("changed_at", "change_id")).alias("_w"),
                 F.count(F.lit(1)).alias("events"))
            .select("customer_key", "_w.change_id", "_w.op", "_w.changed_at",
                    *[f"_w.{c}" for c in CUSTOMER_ATTRIBUTES], "events"))


def streaming_customer_latest_state(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Each customer's latest change (latest changed_at, then larger change_id), whatever the arrival order.

    Repeated events are dropped by change id in Spark's state store, and a
    stateful aggregation keeps each customer's winning event (``max_by``) and
    event count. Every micro-batch upserts the customers it changed into
    ``<root>/state``; the returned table is each customer's latest row.
    """
    spark = stream.sparkSession
    out = os.path.join(root, "state")
    run_until_caught_up(_latest_state(stream), checkpoint, lambda b, i: write_batch(b, out, i),
                        output_mode="update")
    snapshots = read_batches(spark, out, _latest_state(_empty(spark, stream.schema)).schema)
    return latest_rows(snapshots, ["customer_key"])


# Running value per customer ----------------------------------------------------------------------

def _customer_totals(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("customer_key")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
                 F.sum("sales_amount").cast(MONEY_TOTAL).alias("revenue"),
                 F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")))


def _customer_orders(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("order_number").isNotNull()).select("customer_key", "order_number").dropDuplicates()
            .groupBy("customer_key").agg(F.count(F.lit(1)).alias("orders")))


def streaming_customer_running_value(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Running orders, lines, units, revenue and first and last order date per customer.

    The state store holds each customer's totals. A batch brings up to date those
    of the customers that it touches and upserts them into ``<root>/totals``. A
    second query remembers which orders of a customer it has seen and upserts
    their number into ``<root>/orders``, so an order split across batches counts
    once. The returned table is each customer's latest row of both.
    """
    spark = stream.sparkSession
    latest = {}
    for name, running in (("totals", _customer_totals), ("orders", _customer_orders)):
        out = os.path.join(root, name)
        run_until_caught_up(running(stream), os.path.join(checkpoint, name),
                            lambda b, i, out=out: write_batch(b, out, i), output_mode="update")
        latest[name] = latest_rows(read_batches(spark, out, running(_empty(spark, FACT_SALES)).schema), ["customer_key"])
    orders = latest["orders"].withColumnRenamed("customer_key", "_key")
    return (latest["totals"].join(orders, F.col("customer_key").eqNullSafe(F.col("_key")), "left")
            .select("customer_key", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "lines", "units", "revenue",
                    "first_order_date", "last_order_date"))


__all__ = [
    "alerts", "completed_hours", "incremental_fact_load", "late_hours", "late_lines", "streaming_country_weekly_sla",
    "streaming_customer_latest_state", "streaming_customer_running_value", "streaming_daily_sales",
    "streaming_late_order_alerts", "streaming_product_hourly_units",
]
