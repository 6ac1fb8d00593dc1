"""Where revenue comes from: the bridge from booked to reported revenue, and revenue by country over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.operators.dimensions import conform_customer_dimension, trim_space
from starmart.operators.physical import join_small
from starmart.sources.schemas import FACT_BUSINESS_COLUMNS

MONEY_TOTAL = DecimalType(38, 2)


def mart_revenue_bridge(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per reporting table, the steps from revenue really booked to the revenue that the table covers.

    Copies of a line collapse to one row with their number before the joins, and
    dimensions to one row per key with the number of their rows, so a repeated
    key never multiplies lines.
    """
    booked = sales.groupBy(*FACT_BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("_lines"))
    by_product = products.groupBy("product_key").agg(F.count(F.lit(1)).alias("_products"))
    by_customer = customers.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_customers"), F.count("country").alias("_countries"))
    joined = join_small(join_small(booked, by_product, "product_key", "left", source=products),
                        by_customer, "customer_key", "left", source=customers)
    matches = {
        "customer_360": F.col("_products") * F.col("_customers"),
        "product_360": F.col("_products"),
        "monthly_trends": F.when(F.col("order_date").isNotNull(), F.col("_products")),
        "logistics_by_country": F.col("_countries"),
    }
    lines, amount = F.col("_lines"), F.col("sales_amount")

    def total(times, name: str):
        return F.coalesce(F.sum((amount * times).cast(MONEY_TOTAL)), F.lit(0)).cast(MONEY_TOTAL).alias(name)

    def steps(mart: str, joined_rows):
        rows = F.coalesce(joined_rows, F.lit(0))
        return [total(F.when(rows == 0, lines), f"{mart}_excluded"), total(F.when(rows > 1, lines * (rows - 1)), f"{mart}_repeated"),
                total(lines * rows, f"{mart}_total")]

    sums = joined.agg(total(F.lit(1), "booked_revenue"), total(lines - 1, "copied_revenue"),
                      *[step for mart, rows in matches.items() for step in steps(mart, rows)])
    marts = F.array(*[F.struct(F.lit(mart).alias("mart"), "booked_revenue", "copied_revenue",
                               F.col(f"{mart}_excluded").alias("excluded_revenue"),
                               F.col(f"{mart}_repeated").alias("repeated_revenue"),
                               F.col(f"{mart}_total").alias("mart_revenue")) for mart in matches])
    return sums.select(F.inline(marts))


def revenue_by_country_at_order(sales: DataFrame, customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Lines and revenue per country, by where customers lived when they ordered and by where they live now.

    Lines and changes are first reduced to one row per customer and day. The
    window that carries a customer's country forward therefore holds at most one
    row for each day of the calendar, however many lines the customer has.
    """
    place = F.when(F.lower("op") != "delete", F.nullif(trim_space(F.col("country")), F.lit("")))
    changes = (updates.select("customer_key", F.date_add(F.col("changed_at").cast("date"), 1).alias("day"),
                              F.struct(place.alias("country")).alias("_state"), F.struct("changed_at", "change_id").alias("_order"))
               .where(F.col("customer_key").isNotNull()))
    # A change counts from the first midnight after it; one at midnight itself is not yet known at that moment.
    moved = changes.groupBy("customer_key", "day").agg(F.max_by("_state", "_order").alias("_state"))
    sold = (sales.where(F.col("order_date").isNotNull()).groupBy("customer_key", F.col("order_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("_lines"), F.sum("sales_amount").alias("_revenue")))
    days = (sold.unionByName(moved, allowMissingColumns=True).groupBy("customer_key", "day")
            .agg(F.max("_lines").alias("_lines"), F.max("_revenue").alias("_revenue"), F.first("_state", ignorenulls=True).alias("_state")))
    by_day = Window.partitionBy("customer_key").orderBy("day")
    carried = (days.withColumn("_then", F.last("_state", ignorenulls=True).over(by_day))
               .withColumn("_now", F.last("_state", ignorenulls=True).over(
                   by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
               .where(F.col("_lines").isNotNull()))
    known = conform_customer_dimension(customers).select("customer_key", F.col("country").alias("_first"))
    placed = join_small(carried, known, "customer_key", "left", source=customers)

    def country(state: str):
        return F.when(F.col(state).isNull(), F.col("_first")).otherwise(F.col(state)["country"])

    both = F.array(F.struct(country("_then").alias("country"), F.lit(True).alias("_at_order")),
                   F.struct(country("_now").alias("country"), F.lit(False).alias("_at_order")))
    senses = placed.select("_lines", "_revenue", F.inline(both))

    def total(value: str, at_order: bool, kind):
        return F.coalesce(F.sum(F.when(F.col("_at_order") == at_order, F.col(value))), F.lit(0)).cast(kind)

    return senses.groupBy("country").agg(
        total("_lines", True, "long").alias("lines_at_order"), total("_revenue", True, MONEY_TOTAL).alias("revenue_at_order"),
        total("_lines", False, "long").alias("lines_now"), total("_revenue", False, MONEY_TOTAL).alias("revenue_now"))
