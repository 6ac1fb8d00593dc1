"""What the assortment does to profit: companions of slow products, and the drivers of a category's change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.operators.physical import join_small

MONEY_TOTAL = DecimalType(38, 2)


def long_tail_companion_profit(sales: DataFrame, products: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per Long Tail product, its orders and the profit of what else was bought in them.

    ``products`` has one row per key, and so has ``tiers``, the product report
    over it. Orders are reduced to their totals before they meet the tail
    products in them, so no order's lines are paired with each other.
    """
    ranked = tiers.select("product_key", (F.col("pareto_tier") == "Long Tail").alias("_tail"))
    costs = products.select("product_key", "cost")
    lines = join_small(join_small(sales, ranked, "product_key", source=products), costs, "product_key", source=products)
    profit = F.coalesce(F.col("sales_amount") - F.col("cost") * F.col("quantity"), F.lit(0))
    orders = lines.groupBy("order_number").agg(F.sum(F.when(~F.col("_tail"), profit)).cast(MONEY_TOTAL).alias("_others"),
                                               F.every("_tail").alias("_tail_only"))
    held = lines.where("_tail").select("order_number", "product_key").distinct()
    rolled = (held.join(orders, "order_number").groupBy("product_key")
              .agg(F.count(F.lit(1)).alias("orders"), F.count_if("_tail_only").alias("tail_only_orders"),
                   F.coalesce(F.sum("_others"), F.lit(0)).cast(MONEY_TOTAL).alias("companion_profit")))
    return join_small(rolled, tiers.select("product_key", "total_profit"), "product_key", source=products).select(
        "product_key", "total_profit", "orders", "tail_only_orders", "companion_profit")


def profit_change_drivers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and year, the profit change split into units sold, profit per unit, and products that came or went.

    ``products`` has one row per key. Each product's year counts once as itself
    and once as the year before the next one, which replaces a join of the
    yearly table to itself. Quotients are summed as decimals, so that the order
    of the rows doesn't change the result.
    """
    priced = products.where(F.col("cost").isNotNull()).select("product_key", "category", "cost")
    dated = sales.where("order_date IS NOT NULL AND sales_amount IS NOT NULL AND quantity IS NOT NULL")
    yearly = (join_small(dated, priced, "product_key", source=products)
              .groupBy("category", "product_key", F.year("order_date").alias("year"))
              .agg(F.sum("quantity").alias("units"),
                   F.sum(F.col("sales_amount") - F.col("cost") * F.col("quantity")).cast(MONEY_TOTAL).alias("profit")))
    none = F.lit(None)
    roles = F.array(
        F.struct(F.col("year").alias("sales_year"), F.col("units").alias("u"), F.col("profit").alias("p"),
                 none.cast("long").alias("u0"), none.cast(MONEY_TOTAL).alias("p0")),
        F.struct((F.col("year") + 1).alias("sales_year"), none.cast("long").alias("u"), none.cast(MONEY_TOTAL).alias("p"),
                 F.col("units").alias("u0"), F.col("profit").alias("p0")))
    pairs = (yearly.select("category", "product_key", F.inline(roles)).groupBy("category", "product_key", "sales_year")
             .agg(*[F.max(c).alias(c) for c in ("u", "p", "u0", "p0")]))
    change = F.coalesce("p", F.lit(0)) - F.coalesce("p0", F.lit(0))
    stayed = F.coalesce((F.col("u") > 0) & (F.col("u0") > 0), F.lit(False))
    volume = ((F.col("u") - F.col("u0")).cast("double") * F.col("p0").cast("double") / F.col("u0")).cast(DecimalType(38, 10))

    def effect(value, name: str):
        return F.round(F.coalesce(F.sum(value), F.lit(0)), 6).cast("double").alias(name)

    return (pairs.groupBy("category", "sales_year")
            .agg(F.sum("p").cast(MONEY_TOTAL).alias("profit"), F.sum("p0").cast(MONEY_TOTAL).alias("previous_profit"),
                 effect(F.when(stayed, volume), "volume_effect"),
                 effect(F.when(stayed, change.cast(DecimalType(38, 10)) - volume), "unit_profit_effect"),
                 effect(F.when(~stayed, change), "assortment_effect"))
            .where("profit IS NOT NULL AND previous_profit IS NOT NULL"))
