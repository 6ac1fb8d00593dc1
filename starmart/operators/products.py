"""Product 360: unit economics, ROI, profit share, Pareto curve, status and tier.

Plan, per sold product group (key, category, name, maintenance flag):

1. order lines are aggregated per (product_key, order_number), then per
   product_key, before any join: partial aggregation absorbs the hot product
   and the distinct order count needs no expansion;
2. the per-key totals join the product groups (broadcast when proven small):
   units and revenue scale by the group's record count, cost is the group's
   cost sum times the key's units;
3. company profit is a one-row aggregate broadcast to every row; the running
   profit uses the range-split ordering of ``ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.functions import pareto_tier, product_status, ratio
from starmart.operators.physical import join_small, materialize
from starmart.operators.ranking import SortKey, add_running_sum

MONEY_TOTAL = DecimalType(38, 2)
GROUP_KEY = ("product_key", "category", "product_name", "requires_maintenance")
CURVE_ORDER = [SortKey("total_profit", descending=True, nulls_first=False)] + [SortKey(c) for c in GROUP_KEY]

PRODUCT_360_COLUMNS = (
    "product_key", "category", "product_name", "requires_maintenance", "order_count",
    "total_units_sold", "total_revenue", "total_cost", "total_profit", "average_selling_price",
    "average_unit_cost", "profit_margin_pct", "roi_pct", "profit_contribution_pct",
    "cumulative_profit_pct", "product_status", "pareto_tier",
)


def product_groups(products: DataFrame) -> DataFrame:
    """One row per (product_key, category, product_name, maintenance) with record count and cost sum."""
    return (products.where(F.col("product_key").isNotNull())
            .groupBy("product_key", "category", "product_name",
                     F.col("maintenance").alias("requires_maintenance"))
            .agg(F.count(F.lit(1)).alias("_product_rows"), F.sum("cost").alias("_cost_sum")))


def product_key_totals(sales: DataFrame) -> DataFrame:
    """Per product key: distinct orders, units and revenue over all of its lines."""
    per_order = (sales.groupBy("product_key", "order_number")
                 .agg(F.sum("quantity").alias("units"), F.sum("sales_amount").alias("revenue")))
    return (per_order.groupBy("product_key")
            .agg(F.count("order_number").alias("order_count"),
                 F.sum("units").alias("units"),
                 F.sum("revenue").alias("revenue")))


def product_metrics(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units, revenue, cost of goods and profit per sold product group."""
    return metrics_of_totals(product_key_totals(sales), products)


def metrics_of_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """``product_metrics`` from the totals per product key."""
    joined = join_small(totals, product_groups(products), "product_key", source=products)
    copies = F.col("_product_rows")
    return joined.select(
        "product_key", "category", "product_name", "requires_maintenance",
        F.col("order_count").cast("long").alias("order_count"),
        (F.col("units") * copies).cast("long").alias("total_units_sold"),
        (F.col("revenue") * copies).cast(MONEY_TOTAL).alias("total_revenue"),
        (F.col("_cost_sum") * F.col("units")).cast(MONEY_TOTAL).alias("total_cost"),
    ).withColumn("total_profit", (F.col("total_revenue") - F.col("total_cost")).cast(MONEY_TOTAL))


def unit_economics(df: DataFrame) -> DataFrame:
    """Unit-weighted average selling price and unit cost (6 places)."""
    return (df.withColumn("average_selling_price", ratio("total_revenue", "total_units_sold", 6))
            .withColumn("average_unit_cost", ratio("total_cost", "total_units_sold", 6)))


def margin_and_roi(df: DataFrame) -> DataFrame:
    """Profit as a percentage of revenue and of cost (2 places)."""
    return (df.withColumn("profit_margin_pct", ratio("total_profit", "total_revenue", 2, 100))
            .withColumn("roi_pct", ratio("total_profit", "total_cost", 2, 100)))


def with_company_profit(df: DataFrame) -> DataFrame:
    """Add ``company_grand_profit``: the sum of all rows' profit, as a broadcast one-row aggregate."""
    total = df.agg(F.sum("total_profit").cast(MONEY_TOTAL).alias("company_grand_profit"))
    return df.crossJoin(F.broadcast(total))


def pareto_curve(df: DataFrame, **ranking) -> DataFrame:
    """Add ``running_total_profit`` and ``cumulative_profit_pct`` (2 places).

    The running profit sums profit over rows ordered by profit descending
    (nulls last) and the group key, up to and including the row.
    """
    curved = add_running_sum(df, CURVE_ORDER, "total_profit", "running_total_profit", **ranking)
    return curved.withColumn("cumulative_profit_pct",
                             ratio("running_total_profit", "company_grand_profit", 2, 100))


def product_profit_share(df: DataFrame) -> DataFrame:
    """Profit as a percentage of company profit (4 places)."""
    return df.withColumn("profit_contribution_pct",
                         ratio("total_profit", "company_grand_profit", 4, 100))


def with_status(df: DataFrame) -> DataFrame:
    """Efficiency status from the exact return on cost."""
    return df.withColumn("product_status", product_status("total_profit", "total_cost"))


def with_labels(df: DataFrame) -> DataFrame:
    """Efficiency status, and the Pareto tier from the exact running share of company profit."""
    return (with_status(df)
            .withColumn("pareto_tier",
                        pareto_tier("total_profit", "running_total_profit", "company_grand_profit")))


def product_curve(sales: DataFrame, products: DataFrame, **ranking) -> DataFrame:
    """Product metrics, materialized, with company profit, running profit, shares and labels."""
    return curve_of_metrics(product_metrics(sales, products), **ranking)


def curve_of_metrics(metrics: DataFrame, **ranking) -> DataFrame:
    """``product_curve`` from product metrics."""
    metrics = materialize(metrics)
    ranking.setdefault("n", metrics.count())
    shared = product_profit_share(with_company_profit(metrics))
    return with_labels(pareto_curve(unit_economics(margin_and_roi(shared)), **ranking))


def product_360(sales: DataFrame, products: DataFrame, **ranking) -> DataFrame:
    """One row per sold product group with unit economics, ROI, Pareto curve, status and tier."""
    return product_360_of_totals(product_key_totals(sales), products, **ranking)


def product_360_of_totals(totals: DataFrame, products: DataFrame, **ranking) -> DataFrame:
    """``product_360`` from the totals per product key."""
    return curve_of_metrics(metrics_of_totals(totals, products), **ranking).select(*PRODUCT_360_COLUMNS)
