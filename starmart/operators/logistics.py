"""Shipping performance: order-grain fulfillment and country rollups.

Two aggregation levels keep orders weighing equally: lines roll up to one row
per (order, customer country), then orders roll up per country. Lines join the
customer dimension collapsed to (key, country) with a record count, so a
duplicated customer record scales units instead of replicating lines. Both
levels are hash aggregates with map-side partial aggregation; the country level
shuffles at most one row per country per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import DEFAULTS
from starmart.functions import as_date, days_between, month_start, ratio
from starmart.operators.physical import broadcast_if_small, join_small
from starmart.operators.star_joins import customer_countries

ORDER_COLUMNS = ("order_number", "country", "days_to_ship", "is_late_order", "total_units_in_order")
COUNTRY_COLUMNS = (
    "country", "avg_days_to_ship", "total_late_orders", "late_shipment_rate", "total_orders",
    "total_units_sold", "avg_units_per_order",
)


def late_flag(days, sla_days: int):
    """1 when a duration exceeds the target; an unknown duration is on time."""
    return F.when(days > sla_days, 1).otherwise(0)


def _late_order(sla_days: int, name: str = "is_late_order"):
    """Order-level aggregate: 1 when any line takes more than ``sla_days``."""
    def agg(days):
        return F.max(late_flag(days, sla_days)).cast("int").alias(name)
    return agg


def _order_rollup(sales: DataFrame, customers: DataFrame, *extra) -> DataFrame:
    """Lines joined to customer countries, rolled up per (order_number, country).

    ``extra`` are functions of the line's days-to-ship column returning further aggregates.
    """
    lines = join_small(sales, customer_countries(customers), "customer_key", source=customers)
    days = days_between("order_date", "shipping_date")
    return (lines.groupBy("order_number", "country")
            .agg(F.max(days).cast("int").alias("days_to_ship"),
                 F.sum(F.col("quantity").cast("long") * F.col("_customer_rows")).alias("total_units_in_order"),
                 *[e(days) for e in extra]))


def order_fulfillment(sales: DataFrame, customers: DataFrame, sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    """Per (order_number, country): slowest line's days to ship, late flag and units."""
    return _order_rollup(sales, customers, _late_order(sla_days)).select(*ORDER_COLUMNS)


def country_fulfillment(orders: DataFrame) -> DataFrame:
    """Per country: mean days to ship, late orders, late rate, orders, units, units per order."""
    return country_rates(country_sums(orders))


def country_sums(orders: DataFrame) -> DataFrame:
    """What adds up over a country's orders; ``_counted`` are those with known units."""
    return (orders.groupBy("country")
            .agg(F.sum("days_to_ship").alias("_days"),
                 F.count("days_to_ship").alias("_shipped"),
                 F.sum("is_late_order").cast("long").alias("total_late_orders"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_units_in_order").cast("long").alias("total_units_sold"),
                 F.count("total_units_in_order").alias("_counted")))


def country_rates(sums: DataFrame) -> DataFrame:
    """Logistics by country from ``country_sums``."""
    return (sums
            .withColumn("avg_days_to_ship", ratio("_days", "_shipped", 6))
            .withColumn("late_shipment_rate", ratio("total_late_orders", "total_orders", 6))
            .withColumn("avg_units_per_order", ratio("total_units_sold", "total_orders", 6))
            .select(*COUNTRY_COLUMNS))


def logistics_by_country(sales: DataFrame, customers: DataFrame, sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    """One row per customer country with shipping speed, lateness and volume."""
    return country_fulfillment(order_fulfillment(sales, customers, sla_days))


def sla_breach_countries(logistics: DataFrame, min_late_rate: float = 0.0) -> DataFrame:
    """Countries whose late rate exceeds ``min_late_rate``, ranked from worst.

    The input has one row per country, so the ranking window is bounded by the
    number of countries.
    """
    breached = logistics.where(F.col("late_shipment_rate").isNotNull()
                               & (F.col("late_shipment_rate") > F.lit(min_late_rate)))
    order = Window.orderBy(F.col("late_shipment_rate").desc(), F.col("total_late_orders").desc(),
                           F.col("country").asc_nulls_first())
    return breached.select("country", "late_shipment_rate", "total_late_orders", "total_orders",
                           F.row_number().over(order).cast("int").alias("breach_rank"))


def late_rate_by_country_month(sales: DataFrame, customers: DataFrame,
                               sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    """Late rate and mean days to ship per (country, month of the order's earliest dated line)."""
    def first_order_date(days):
        return F.min("order_date").alias("_first_order_date")

    orders = _order_rollup(sales, customers, _late_order(sla_days), first_order_date)
    rolled = (orders.where(F.col("_first_order_date").isNotNull())
              .groupBy("country", month_start("_first_order_date").alias("month_start"))
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.sum("is_late_order").cast("long").alias("late_orders"),
                   F.sum("days_to_ship").alias("_days"), F.count("days_to_ship").alias("_shipped")))
    return rolled.select("country", "month_start", "orders", "late_orders",
                         ratio("late_orders", "orders", 6).alias("late_rate"),
                         ratio("_days", "_shipped", 6).alias("avg_days_to_ship"))


def sla_threshold_sweep(sales: DataFrame, customers: DataFrame,
                        targets: tuple[int, ...] = (3, 5, 7, 10, 14)) -> DataFrame:
    """Late orders and late rate per (country, target) for several shipping targets, in one pass."""
    orders = _order_rollup(sales, customers, *[_late_order(t, f"_late_{t}") for t in targets])
    rolled = orders.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[F.sum(f"_late_{t}").alias(f"_late_{t}") for t in targets])
    cells = F.array(*[F.struct(F.lit(t).alias("sla_days"),
                               F.col(f"_late_{t}").cast("long").alias("total_late_orders"))
                      for t in targets])
    return (rolled.select("country", "total_orders", F.inline(cells))
            .select("country", "sla_days", "total_orders", "total_late_orders",
                    ratio("total_late_orders", "total_orders", 6).alias("late_shipment_rate")))


def due_date_misses(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer country (null its own group): lines shipped after their due date and the miss rate."""
    lines = join_small(sales.where(F.col("shipping_date").isNotNull() & F.col("due_date").isNotNull()),
                       customer_countries(customers, keep_null_country=True), "customer_key", source=customers)
    past_due = F.datediff("shipping_date", "due_date")
    copies = F.col("_customer_rows")
    rolled = (lines.groupBy("country")
              .agg(F.sum(copies).cast("long").alias("shipped_lines"),
                   F.sum(F.when(past_due > 0, copies).otherwise(0)).cast("long").alias("missed_lines"),
                   F.max(F.when(past_due > 0, past_due)).cast("int").alias("max_days_past_due")))
    return rolled.select("country", "shipped_lines", "missed_lines",
                         ratio("missed_lines", "shipped_lines", 6).alias("miss_rate"),
                         "max_days_past_due")


def unshipped_backlog(sales: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Orders with unshipped lines ordered on or before ``as_of``, with the oldest open line's age."""
    day = as_date(as_of)
    open_lines = sales.where(F.col("shipping_date").isNull() & (F.col("order_date") <= day))
    return (open_lines.groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("open_lines"),
                 F.sum("quantity").cast("long").alias("open_units"),
                 F.min("order_date").alias("oldest_order_date"))
            .withColumn("age_days", F.datediff(day, F.col("oldest_order_date"))))


def normalized_countries(customers: DataFrame) -> DataFrame:
    """Customer records with ``country`` replaced by one spelling per trimmed, lower-cased form.

    The spelling kept is the form's most frequent raw value among customer
    records, ties going to the smallest value. The mapping is built from the
    distinct raw values, a table the size of the country list.
    """
    form = F.lower(F.regexp_replace(F.col("country"), r"^\s+|\s+$", ""))
    spellings = (customers.where(F.col("country").isNotNull())
                 .groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("_form", form))
    choice = F.min_by(F.col("country"), F.struct(-F.col("_n"), F.col("country")))
    mapping = (spellings.groupBy("_form").agg(choice.alias("_display"))
               .join(spellings.select("country", "_form"), "_form")
               .select(F.col("country").alias("_raw"), "_display"))
    joined = customers.join(broadcast_if_small(mapping), customers["country"] == F.col("_raw"), "left")
    return joined.withColumn("country", F.col("_display")).drop("_raw", "_display")


def logistics_by_normalized_country(sales: DataFrame, customers: DataFrame,
                                    sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    """Logistics by country after merging spellings that differ only in case or surrounding spaces."""
    return logistics_by_country(sales, normalized_countries(customers), sla_days)
