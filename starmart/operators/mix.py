"""Revenue mix reports: age group by category, maintenance share, price realization and returns.

Lines join each dimension collapsed to one row per (key, reported attribute)
with its record count, so repeated dimension keys scale the measures instead
of replicating order lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.config import DEFAULTS
from starmart.functions import age_group, completed_age, ratio
from starmart.operators.physical import join_small
from starmart.operators.star_joins import customer_countries, lines_with_products

MONEY_TOTAL = DecimalType(38, 2)


def customer_age_groups(customers: DataFrame, as_of: _dt.date | str = DEFAULTS.as_of) -> DataFrame:
    """One row per (customer_key, age_group) with its number of records."""
    return (customers.where(F.col("customer_key").isNotNull())
            .groupBy("customer_key", age_group(completed_age("birthdate", as_of)).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("_customer_rows")))


def age_group_category_mix(sales: DataFrame, customers: DataFrame, products: DataFrame,
                           as_of: _dt.date | str = DEFAULTS.as_of) -> DataFrame:
    """Lines, units, revenue and profit per (customer age group, product category)."""
    lines = lines_with_products(sales, products, ("category",))
    joined = join_small(lines, customer_age_groups(customers, as_of), "customer_key", source=customers)
    c = F.col("_customer_rows")
    return (joined.groupBy("age_group", "category")
            .agg(F.sum(F.col("lines_x") * c).cast("long").alias("lines"),
                 F.sum(F.col("units_x") * c).cast("long").alias("units"),
                 F.sum(F.col("revenue_x") * c).cast(MONEY_TOTAL).alias("revenue"),
                 F.sum(F.col("profit_x") * c).cast(MONEY_TOTAL).alias("profit")))


def needs_maintenance(flag: str = "maintenance"):
    """True when the flag, trimmed, is 'yes' in any case."""
    return F.lower(F.regexp_replace(F.col(flag), r"^\s+|\s+$", "")) == "yes"


def maintenance_revenue_share(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer country: revenue, revenue from products needing maintenance, and that share."""
    product_flags = (products.where(F.col("product_key").isNotNull())
                     .groupBy("product_key")
                     .agg(F.count(F.lit(1)).alias("_product_rows"),
                          F.count_if(F.coalesce(needs_maintenance(), F.lit(False))).alias("_upkeep_rows")))
    lines = join_small(join_small(sales, product_flags, "product_key", source=products),
                       customer_countries(customers, keep_null_country=True), "customer_key", source=customers)
    amount = F.col("sales_amount") * F.col("_customer_rows")
    rolled = (lines.groupBy("country")
              .agg(F.sum(amount * F.col("_product_rows")).cast(MONEY_TOTAL).alias("revenue"),
                   F.coalesce(F.sum(amount * F.col("_upkeep_rows")), F.lit(0)).cast(MONEY_TOTAL)
                   .alias("maintenance_revenue")))
    return rolled.withColumn("maintenance_share_pct", ratio("maintenance_revenue", "revenue", 2, 100))


def price_realization(sales: DataFrame) -> DataFrame:
    """Per product: realized revenue against list price times quantity, and discounted lines."""
    priced = sales.where(F.col("sales_amount").isNotNull() & F.col("price").isNotNull()
                         & F.col("quantity").isNotNull())
    listed = F.col("price") * F.col("quantity")
    rolled = (priced.groupBy("product_key")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum(listed).cast(MONEY_TOTAL).alias("list_value"),
                   F.sum("sales_amount").cast(MONEY_TOTAL).alias("realized_value"),
                   F.count_if(F.col("sales_amount") < listed).alias("discounted_lines"),
                   F.count_if(F.col("sales_amount") > listed).alias("overcharged_lines")))
    return rolled.select("product_key", "lines", "list_value", "realized_value",
                         ratio("realized_value", "list_value", 2, 100).alias("realization_pct"),
                         "discounted_lines", "overcharged_lines")


def returns_by_product(sales: DataFrame) -> DataFrame:
    """Per product with at least one return line (negative quantity): returns against units sold.

    ``returned_units`` and ``refunded_revenue`` are the negated sums of quantity
    and amount over return lines; ``units_sold`` sums positive quantities;
    ``return_rate_pct`` is returned over sold units, 2 places, null when nothing
    was sold. One partial aggregation per product absorbs a hot product.
    """
    q = F.col("quantity")
    rolled = (sales.groupBy("product_key")
              .agg(F.count_if(q < 0).alias("return_lines"),
                   F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("long").alias("returned_units"),
                   F.coalesce(-F.sum(F.when(q < 0, F.col("sales_amount"))), F.lit(0)).cast(MONEY_TOTAL)
                   .alias("refunded_revenue"),
                   F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("units_sold")))
    return (rolled.where(F.col("return_lines") > 0)
            .withColumn("return_rate_pct", ratio("returned_units", "units_sold", 2, 100)))
