"""Dashboard reports computed from the customer and product marts.

Every report aggregates a mart that already has one row per customer or
product group, so each is a partial-aggregate hash aggregation or a top-k.
Grand totals are one-row aggregates broadcast to every group; per-country
top-k uses a ``row_number`` filter, which Spark plans with a map-side group
limit so a country holding a third of all customers ships at most ``k`` rows
per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.functions import ratio

MONEY_TOTAL = DecimalType(38, 2)


def _with_grand_total(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add the sum of ``column`` over all rows; the broadcast side is a one-row aggregate."""
    total = df.agg(F.sum(column).alias(out))
    return df.crossJoin(F.broadcast(total))


def pareto_tier_summary(product_360: DataFrame) -> DataFrame:
    """Products, revenue, profit and share of company profit per Pareto tier."""
    tiers = (product_360.groupBy("pareto_tier")
             .agg(F.count(F.lit(1)).alias("products"),
                  F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
                  F.sum("total_profit").cast(MONEY_TOTAL).alias("total_profit")))
    return (_with_grand_total(tiers, "total_profit", "_all")
            .withColumn("profit_share_pct", ratio("total_profit", "_all", 2, 100))
            .select("pareto_tier", "products", "total_revenue", "total_profit", "profit_share_pct"))


def category_performance(product_360: DataFrame) -> DataFrame:
    """Units, revenue, cost, profit, margin and unit share per product category."""
    cats = (product_360.groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sum("total_units_sold").cast("long").alias("total_units_sold"),
                 F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
                 F.sum("total_cost").cast(MONEY_TOTAL).alias("total_cost"),
                 F.sum("total_profit").cast(MONEY_TOTAL).alias("total_profit")))
    return (_with_grand_total(cats, "total_units_sold", "_all")
            .withColumn("margin_pct", ratio("total_profit", "total_revenue", 2, 100))
            .withColumn("units_share_pct", ratio("total_units_sold", "_all", 2, 100))
            .select("category", "products", "total_units_sold", "total_revenue", "total_cost",
                    "total_profit", "margin_pct", "units_share_pct"))


def margin_roi_correlation(product_360: DataFrame) -> DataFrame:
    """Sample Pearson correlation of unrounded margin and ROI over products where both exist."""
    usable = product_360.where(
        F.col("total_profit").isNotNull()
        & F.col("total_revenue").isNotNull() & (F.col("total_revenue") != 0)
        & F.col("total_cost").isNotNull() & (F.col("total_cost") != 0))
    # whole cents are exact doubles, so equal ratios are equal numbers and their variance is 0
    profit, revenue, cost = ((F.col(c) * 100).cast("double") for c in ("total_profit", "total_revenue", "total_cost"))
    pairs = usable.select((profit / revenue).alias("m"), (profit / cost).alias("r"))
    stats = pairs.agg(F.count(F.lit(1)).alias("products"), F.try_divide(F.covar_samp("m", "r"), F.stddev_samp("m") * F.stddev_samp("r")).alias("c"),
                      (F.max("m") - F.min("m")).alias("vm"), (F.max("r") - F.min("r")).alias("vr"))
    degenerate = (F.col("products") < 2) | (F.col("vm") == 0) | (F.col("vr") == 0)
    return stats.select(F.col("products").cast("long"),
                        F.when(degenerate, F.lit(None)).otherwise(F.col("c")).cast("double")
                        .alias("correlation"))


def top_products_by_profit(product_360: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most profitable products, ranked; ties break on the product group key.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged on one task,
    so only ``k`` rows per partition move.
    """
    order = [F.col("total_profit").desc(), F.col("product_key").asc_nulls_first(),
             F.col("category").asc_nulls_first(), F.col("product_name").asc_nulls_first(),
             F.col("requires_maintenance").asc_nulls_first()]
    top = product_360.where(F.col("total_profit").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_key", "product_name", "category", "total_profit",
                      "profit_contribution_pct")


def persona_summary(customer_360: DataFrame) -> DataFrame:
    """Customers, revenue, profit, profit share and profit per customer for each persona."""
    personas = (customer_360.groupBy("customer_persona")
                .agg(F.count(F.lit(1)).alias("customers"),
                     F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
                     F.sum("total_profit").cast(MONEY_TOTAL).alias("total_profit")))
    return (_with_grand_total(personas, "total_profit", "_all")
            .withColumn("profit_share_pct", ratio("total_profit", "_all", 2, 100))
            .withColumn("avg_profit_per_customer", ratio("total_profit", "customers", 2))
            .select("customer_persona", "customers", "total_revenue", "total_profit",
                    "profit_share_pct", "avg_profit_per_customer"))


def persona_country_matrix(customer_360: DataFrame) -> DataFrame:
    """Buying customers per (country, persona) and their share of the country's customers.

    The window runs over the aggregated pairs (countries times six personas), not customers.
    """
    pairs = customer_360.groupBy("country", "customer_persona").agg(F.count(F.lit(1)).alias("customers"))
    per_country = F.sum("customers").over(Window.partitionBy("country"))
    return pairs.select("country", "customer_persona", "customers",
                        ratio(F.col("customers"), per_country, 2, 100).alias("country_share_pct"))


def top_customers_by_country(customer_360: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable customers per country (null countries together), ranked."""
    order = Window.partitionBy("country").orderBy(
        F.col("total_profit").desc(), F.col("customer_key").asc_nulls_first(),
        F.col("customer_name").asc_nulls_first(), F.col("birthdate").asc_nulls_first())
    ranked = (customer_360.where(F.col("total_profit").isNotNull())
              .withColumn("rank", F.row_number().over(order)))
    return (ranked.where(F.col("rank") <= k)
            .select("country", F.col("rank").cast("int"), "customer_key", "customer_name",
                    "total_profit", "total_orders"))

