"""Reporting tables brought up to date from what has arrived, without reading all order lines again.

Each run keeps, beside the four tables, what the next run needs to go on from
them:

* order lines by order month, to tell new lines from copies of old ones; only the
  months that arrivals touch are read;
* which orders each customer and product has, as distinct orders don't add up;
  with a customer's orders, their shipping figures, from which a country's figures
  can be taken back when its customers move or are deleted;
* totals per customer, product, month and country, to which new lines are added.

A run writes into a folder of its own, and is recorded only once all of it is
written. A stopped run leaves nothing that counts, and a run without arrivals is
not made. The totals are as many as there are customers, products, months and
countries; ranking them again is all that is done for every row. The cleaned
customers and products, which most steps read, are made once a run.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.config import DEFAULTS
from starmart.functions import days_between
from starmart.operators import customers as cu
from starmart.operators import dimensions as dm
from starmart.operators import logistics as lo
from starmart.operators import products as pr
from starmart.operators import trends as tr
from starmart.operators.physical import broadcast_if_small, join_small, materialize, together
from starmart.operators.star_joins import customer_countries, lines_with_products
from starmart.plans.loads import stored_table
from starmart.plans.publish import CURATED_FACT, collapse_copies, default_root, lines_not_in, publish_table, with_order_month
from starmart.sources import read_table
from starmart.sources.schemas import FACT_BUSINESS_COLUMNS

#: The column that tells a reporting table's rows apart, and the measure whose sum is its control total.
MARTS = {"customer_360": ("customer_key", "total_revenue"), "product_360": ("product_key", "total_revenue"),
         "monthly_trends": ("month_start", "monthly_profit"), "logistics_by_country": ("country", "total_units_sold")}

RUNS = "until timestamp_ntz, folder string, marts map<string,string>"
MONEY = DecimalType(38, 2)

#: What each run adds to, by table; all runs' rows together are the table.
GROWING = {
    "lines": CURATED_FACT,
    "customer_orders": "order_number string, customer_key long, days_to_ship int, units long, known_product boolean",
    "product_orders": "product_key long, order_number string",
}
#: What each run writes whole.
TOTALS = {
    "customer_totals": "customer_key long, total_orders long, units long, revenue decimal(38,2), profit decimal(38,2), first_order date, last_order date",
    "product_totals": "product_key long, order_count long, units long, revenue decimal(38,2)",
    "month_totals": "month_start date, monthly_profit decimal(38,2)",
    "country_totals": "country string, _days long, _shipped long, total_late_orders long, total_orders long, total_units_sold long, _counted long",
    "customers": "customer_key long, country string, _customer_rows long",
}


class History:
    """The runs of one landing folder under ``root``, oldest first."""

    def __init__(self, spark: SparkSession, folder: str, root: str, *settings: object):
        self.spark, self.root = spark, root
        layout = [*GROWING.items(), *TOTALS.items()]  # a history with other columns isn't gone on from
        name = hashlib.sha256(repr((folder, *map(str, settings), layout)).encode()).hexdigest()[:16]
        self.place = os.path.join(root, f"mart_history_{name}")

    def runs(self) -> list:
        return sorted(stored_table(self.spark, os.path.join(self.place, "runs"), RUNS).collect(), key=lambda run: run["until"])

    def read(self, runs: list, table: str) -> DataFrame:
        """A table as ``runs`` left it; empty before the first."""
        schema = GROWING.get(table) or TOTALS[table]
        of = runs if table in GROWING else runs[-1:]
        if not of:
            return self.spark.createDataFrame([], schema)
        parts = [self.spark.read.schema(schema).parquet(os.path.join(run["folder"], table)) for run in of]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole

    def record(self, until: _dt.datetime, folder: str, marts: dict[str, str]) -> None:
        self.spark.createDataFrame([(until, folder, marts)], RUNS).coalesce(1).write.mode("append").parquet(os.path.join(self.place, "runs"))


def _unknown(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The ``pairs`` that ``known`` lacks; where they are few, ``known`` is only scanned, not shuffled."""
    pairs = materialize(pairs)
    seen = known.join(broadcast_if_small(pairs), pairs.columns, "left_semi")
    return pairs.join(seen, pairs.columns, "left_anti")


def _added(old: DataFrame, new: DataFrame, key: str, **how) -> DataFrame:
    """Totals per ``key`` of two tables of totals: sums, but for columns whose aggregate ``how`` names."""
    columns = [how.get(f.name, F.sum)(f.name).cast(f.dataType).alias(f.name) for f in old.schema if f.name != key]
    return old.unionByName(new).groupBy(key).agg(*columns)


def customer_orders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order and customer: the slowest line's days to ship, units, and whether any line's product is known."""
    known = products.where("product_key IS NOT NULL").select("product_key", F.lit(True).alias("_known")).distinct()
    return (join_small(lines, known, "product_key", "left", source=products)
            .groupBy("order_number", "customer_key")
            .agg(F.max(days_between("order_date", "shipping_date")).alias("days_to_ship"), F.sum("quantity").alias("units"),
                 (F.count("_known") > 0).alias("known_product")))


def _country_sums(shipments: DataFrame, countries: DataFrame, sla_days: int) -> DataFrame:
    """``logistics.country_sums`` of the orders in ``shipments``, by the countries their customers have."""
    orders = (join_small(shipments, countries.where("country IS NOT NULL"), "customer_key", source=countries)
              .groupBy("order_number", "country")
              .agg(F.max("days_to_ship").alias("days_to_ship"), F.sum(F.col("units") * F.col("_customer_rows")).alias("total_units_in_order"))
              .withColumn("is_late_order", lo.late_flag(F.col("days_to_ship"), sla_days)))
    return lo.country_sums(orders)


def take_in(history: History, sales: DataFrame, customers: DataFrame, products: DataFrame, until: _dt.datetime,
            as_of=DEFAULTS.as_of, sla_days: int = DEFAULTS.sla_days) -> None:
    """One run: adds ``sales``, all order lines that arrived since the last one, and publishes the tables over ``customers`` as they are now.

    ``customers`` and ``products`` have one row per key. Products must be those of earlier runs.
    """
    spark, runs = history.spark, history.runs()
    folder = os.path.join(history.place, f"run_{uuid.uuid4().hex}")
    before = lambda table: history.read(runs, table)

    def write(table: str, df: DataFrame, *partitions: str) -> DataFrame:
        path = os.path.join(folder, table)
        df.write.partitionBy(*partitions).parquet(path)
        return spark.read.schema(GROWING.get(table) or TOTALS[table]).parquet(path)

    def unknown(pairs: DataFrame, known: DataFrame) -> DataFrame:
        return _unknown(pairs, known.select(pairs.columns)) if runs else pairs

    def new_lines() -> DataFrame:
        # Few lines have copies, so they are only looked for after the shuffle.
        fresh = lines_not_in(sales, before("lines")) if runs else with_order_month(collapse_copies(sales.repartition(*FACT_BUSINESS_COLUMNS)))
        return write("lines", fresh.hint("rebalance", F.col("order_month")), "order_month")

    lines, customers, products = together(spark, new_lines, lambda: materialize(customers), lambda: materialize(products))
    new_orders = lambda pairs, key, name: pairs.groupBy(key).agg(F.count("*").alias(name))
    publish = lambda name, mart: (name, publish_table(mart, name, history.root)[0])

    def publish_customers(orders: DataFrame) -> tuple[str, str]:
        pairs = unknown(orders.where("known_product").select("customer_key", "order_number"), before("customer_orders").where("known_product"))
        by_customer = lines_with_products(lines, products).groupBy("customer_key").agg(
            F.sum("units_x").alias("units"), F.sum("revenue_x").alias("revenue"), F.sum("profit_x").alias("profit"),
            F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
        counted = by_customer.join(new_orders(pairs, "customer_key", "total_orders"), "customer_key", "left").fillna(0, ["total_orders"])
        totals = write("customer_totals", _added(before("customer_totals"), counted, "customer_key", first_order=F.min, last_order=F.max))
        return publish("customer_360", cu.customer_360_of_totals(totals, customers, as_of))

    def publish_countries(orders: DataFrame) -> tuple[str, str]:
        countries = write("customers", customer_countries(customers, keep_null_country=True))
        totals = write("country_totals", _moved_totals(before, orders, countries, sla_days) if runs else _country_sums(orders, countries, sla_days))
        return publish("logistics_by_country", lo.country_rates(totals))

    def publish_of_orders() -> list[tuple[str, str]]:
        orders = write("customer_orders", customer_orders(lines, products))
        return together(spark, lambda: publish_customers(orders), lambda: publish_countries(orders))

    def publish_products() -> list[tuple[str, str]]:
        pairs = write("product_orders", unknown(lines.select("product_key", "order_number").distinct(), before("product_orders")))
        by_product = lines.groupBy("product_key").agg(F.sum("quantity").alias("units"), F.sum("sales_amount").alias("revenue"))
        counted = by_product.join(new_orders(pairs, "product_key", "order_count"), "product_key", "left").fillna(0, ["order_count"])
        totals = write("product_totals", _added(before("product_totals"), counted, "product_key"))
        return [publish("product_360", pr.product_360_of_totals(totals, products))]

    def publish_months() -> list[tuple[str, str]]:
        totals = write("month_totals", _added(before("month_totals"), tr.monthly_profit(lines, products), "month_start"))
        return [publish("monthly_trends", tr.growth(totals))]

    history.record(until, folder, dict(sum(together(spark, publish_of_orders, publish_products, publish_months), [])))


def _moved_totals(before: Callable[[str], DataFrame], orders: DataFrame, countries: DataFrame, sla_days: int) -> DataFrame:
    """Country totals after new ``orders`` and changes of customers' countries.

    Only orders with new lines, or of customers who moved, came or went, are
    taken out of the totals as they were and put back as they are.
    """
    countries_before = before("customers")
    was = countries_before.select("customer_key", F.struct("country").alias("was"))
    now = countries.select("customer_key", F.struct("country").alias("now"))
    changed = materialize(was.join(now, "customer_key", "full").where(~F.col("was").eqNullSafe(F.col("now"))).select("customer_key"))
    old = before("customer_orders")
    touched = materialize(orders.select("order_number").union(
        old.join(broadcast_if_small(changed), "customer_key", "left_semi").select("order_number")).distinct())
    of_touched = old.join(broadcast_if_small(touched), "order_number", "left_semi")
    sums = before("country_totals")
    taken = _country_sums(of_touched, countries_before, sla_days)
    taken = taken.select("country", *[(-F.col(name)).alias(name) for name in sums.columns[1:]])
    changed_sums = taken.unionByName(_country_sums(of_touched.unionByName(orders), countries, sla_days))
    unknown: Column = F.when(F.col("_counted") > 0, F.col("total_units_sold"))
    return _added(sums, changed_sums, "country").where("total_orders > 0").withColumn("total_units_sold", unknown)


def _time(at: _dt.datetime) -> Column:
    """A time without a zone, whatever the session's zone is."""
    return F.lit(at.isoformat(" ")).cast("timestamp_ntz")


def changes(spark: SparkSession, before: dict[str, str], after: dict[str, str]) -> DataFrame:
    """Per reporting table: its rows and control total, and how many rows were added, changed or removed since ``before``."""
    report = None
    for name, (key, measure) in MARTS.items():
        new = spark.read.parquet(after[name])
        values = F.struct(*[c for c in new.columns if c != key])
        old = spark.read.parquet(before[name]).select(F.col(key).alias("key"), values.alias("was"))
        both = new.select(F.col(key).alias("key"), values.alias("now")).join(old, "key", "full")
        row = both.agg(
            F.count("now").alias("row_count"), F.count_if(F.col("was").isNull()).alias("rows_added"),
            F.count_if(F.col("was").isNotNull() & F.col("now").isNotNull() & (F.col("was") != F.col("now"))).alias("rows_changed"),
            F.count_if(F.col("now").isNull()).alias("rows_removed"), F.sum(F.col("now")[measure]).cast(MONEY).alias("control_total"))
        row = row.select(F.lit(name).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report


def incremental_mart_refresh(spark: SparkSession, folder: str, root: str | None = None, since: _dt.datetime = _dt.datetime(2024, 12, 1),
                             until: _dt.datetime | None = None, as_of=DEFAULTS.as_of, sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    """Publish the reporting tables as of ``since``, bring them up to date with later arrivals, and report what changed.

    Arrivals count by their load time, up to but without ``until`` (default: all
    there are). The first call builds the tables as of ``since``; later ones go on
    from the last run and take in only what has arrived after it. The report
    compares the tables as of ``since`` with the latest.
    """
    history = History(spark, folder, root or default_root(spark), since, as_of, sla_days)
    lines, updates = read_table(spark, folder, "fact_sales"), read_table(spark, folder, "customer_updates")
    products = dm.conform_product_dimension(read_table(spark, folder, "dim_products"))
    if until is None:
        last = [df.agg(F.max(name)).first()[0] for df, name in ((lines, "loaded_at"), (updates, "ingested_at"))]
        until = max([t for t in last if t is not None], default=since) + _dt.timedelta(microseconds=1)
    for end in (since, until):
        runs = history.runs()
        if runs and end <= runs[-1]["until"]:
            continue
        arrived = F.col("loaded_at") < _time(end)
        if runs:
            arrived &= F.col("loaded_at") >= _time(runs[-1]["until"])
        merged = dm.customer_dimension_upsert(read_table(spark, folder, "dim_customers"), updates.where(F.col("ingested_at") < _time(end)))
        take_in(history, lines.where(arrived), dm.conform_customer_dimension(merged.drop("last_change_id")), products, end, as_of, sla_days)
    runs = history.runs()
    return changes(spark, runs[0]["marts"], runs[-1]["marts"])
