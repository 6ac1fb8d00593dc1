"""The nightly run: take in what has landed, clean the star, and rebuild the reporting tables from it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import DEFAULTS
from starmart.operators import dimensions as dm
from starmart.operators.physical import broadcast_if_small, materialize
from starmart.plans import loads
from starmart.plans.publish import default_root, published, reporting_tables
from starmart.sources import read_table
from starmart.sources.schemas import FACT_SALES
from starmart.streaming.jobs import merge_new_lines

#: The measure of each reporting table whose sum shows whether two runs agree.
CONTROL_MEASURES = {"customer_360": "total_revenue", "product_360": "total_revenue",
                    "monthly_trends": "monthly_profit", "logistics_by_country": "total_units_sold"}


#: What the record of arrivals holds: a load day or CSV file, its number of lines and their digest when they were taken in.
ARRIVALS = "arrival string, lines long, digest decimal(38,0)"


def arrivals(lines: DataFrame) -> DataFrame:
    """One row per ``arrival`` with its number of lines and a digest of them that doesn't depend on their order."""
    columns = [f.name for f in FACT_SALES.fields]
    line = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return lines.groupBy("arrival").agg(F.count("*").alias("lines"), F.sum(line.cast("decimal(38,0)")).cast("decimal(38,0)").alias("digest"))


def load_order_lines(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Append new order lines and the good lines of new CSV files to the folder's order-line table, and return the table.

    Only load days and files that have changed since they were last taken in are
    looked up in the table; the others are only scanned. Late lines change their
    day, so they are found however late they come. A line that the table already
    holds is not appended again, and arrivals are recorded after their lines are
    written, so a run that was stopped can be repeated.
    """
    place = os.path.dirname(loads.landed_tables(spark, folder, root)["lines"])
    target, record = os.path.join(place, "order_lines"), os.path.join(place, "arrivals")
    booked = read_table(spark, folder, "fact_sales").withColumn("arrival", F.concat(F.lit("day "), F.coalesce(F.to_date("loaded_at").cast("string"), F.lit("unknown"))))
    exported = loads.load_landed_csv(spark, folder, root).withColumn("arrival", F.concat(F.lit("file "), "file_name")).drop("file_name", "line_number")
    lines = booked.unionByName(exported, allowMissingColumns=True)
    changed = materialize(arrivals(lines).join(loads.stored_table(spark, record, ARRIVALS), ["arrival", "lines", "digest"], "left_anti"))
    if not changed.isEmpty():
        merge_new_lines(lines.join(broadcast_if_small(changed), "arrival", "left_semi").drop("arrival"), target)
        changed.write.mode("append").parquet(record)
    return loads.stored_table(spark, target, FACT_SALES)


def nightly_warehouse_refresh(spark: SparkSession, folder: str, root: str | None = None,
                              as_of=DEFAULTS.as_of, sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    """Load order lines, customer changes and products, and publish the four reporting tables over them.

    Returns each table's name, rows and control total, read from what was
    written. Failed CSV lines are in ``loads.quarantined_csv_lines``.
    """
    root = root or default_root(spark)
    sales = load_order_lines(spark, folder, root)
    merged = loads.merge_customer_feed(spark, folder, root).drop("last_change_id")
    customers = published(dm.conform_customer_dimension(merged), "dim_customers_conformed", root)
    products = loads.conform_product_dimension(spark, folder, root)
    report = None
    for name, mart in reporting_tables(sales, customers, products, as_of, sla_days).items():
        control = F.sum(CONTROL_MEASURES[name]).cast("decimal(38,2)")
        row = published(mart, name, root).agg(F.count(F.lit(1)).alias("row_count"), control.alias("control_total"))
        row = row.select(F.lit(name).alias("table_name"), "row_count", "control_total")
        report = row if report is None else report.unionByName(row)
    return report
