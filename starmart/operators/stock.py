"""How much stock to hold of the products that earn most of the profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import DEFAULTS
from starmart.functions import as_date, ratio
from starmart.operators.physical import broadcast_if_small, materialize
from starmart.sources.schemas import FACT_BUSINESS_COLUMNS


def daily_demand(sales: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """(product_key, order_date, units) ordered before ``as_of``; copies of a line count once, returns and undated lines not at all."""
    ordered = sales.where((F.col("order_date") < as_date(as_of)) & (F.col("quantity") > 0))
    return (ordered.select(*FACT_BUSINESS_COLUMNS).distinct().groupBy("product_key", "order_date")
            .agg(F.sum("quantity").cast("long").alias("units")))


def safety_stock(sales: DataFrame, products: DataFrame, as_of=DEFAULTS.as_of, lead_days: int = 7) -> DataFrame:
    """Units to hold of each of ``products`` so that demand like its highest in any ``lead_days`` days doesn't empty the shelf.

    ``products`` has a product_key and comes from a product dimension. Stock
    covers what the busiest ``lead_days`` days asked for beyond the average,
    which counts from the product's first demand. Demand only rises on a day with
    orders, so the earliest busiest stretch ends on one and days without orders
    need no rows. Each product's window holds at most one row a day.
    """
    keys = broadcast_if_small(materialize(products.select("product_key").distinct()))
    demand = daily_demand(sales.join(keys, "product_key", "left_semi"), as_of)
    day = F.unix_date("order_date")
    stretch = Window.partitionBy("product_key").orderBy(day).rangeBetween(1 - lead_days, 0)
    totals = (demand.withColumn("stretch", F.sum("units").over(stretch))
              .groupBy("product_key")
              .agg(F.max("stretch").alias("peak_units"),
                   F.max_by("order_date", F.struct("stretch", -day)).alias("peak_date"),
                   F.sum("units").alias("units"),
                   F.datediff(as_date(as_of), F.min("order_date")).cast("long").alias("days")))
    whole_average = F.expr(f"{lead_days} * units div days")
    return totals.select("product_key", "peak_units", "peak_date", ratio("units", "days", 6, lead_days).alias("avg_units"),
                         F.greatest(F.col("peak_units") - whole_average, F.lit(0)).cast("long").alias("safety_stock"))
