"""Market-basket analysis: frequent product sets, pairs, rules and co-purchase components.

A basket is the set of distinct products on one order number. Frequent sets
are mined with Spark's parallel FP-growth (``pyspark.ml.fpm.FPGrowth``), which
shards conditional transactions by item instead of enumerating every product
pair of every basket, so a large basket costs a few conditional transactions,
not a quadratic number of pairs. Support, confidence and lift are then
computed from the mined counts as exact ratios. Where only pairs are asked for,
they are counted directly.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import ratio
from starmart.operators.graphs import connected_components
from starmart.operators.physical import broadcast_if_small, materialize


def baskets(sales: DataFrame) -> DataFrame:
    """One row per order number with its distinct products as an array."""
    return (sales.where(F.col("product_key").isNotNull())
            .groupBy("order_number").agg(F.collect_set("product_key").alias("items")))


def min_count(min_support: float, n: int, floor: int = 2) -> int:
    """Smallest basket count that is at least ``min_support * n`` and at least ``floor``."""
    exact = Fraction(str(min_support)) * n
    return max(floor, math.ceil(exact))


def frequent_sets(sales: DataFrame, min_support: float, floor: int = 2) -> tuple[DataFrame, int]:
    """Every product set contained in at least ``min_count`` baskets: (items ascending, size, orders).

    Returns the sets and the number of baskets N.
    """
    basket_df = materialize(baskets(sales))
    n = basket_df.count()
    needed = min_count(min_support, n, floor)
    if n == 0:
        empty = basket_df.sparkSession.createDataFrame([], "items array<bigint>, size int, orders bigint")
        return empty, 0
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / n), minConfidence=1.0).fit(basket_df)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"))
    sets = sets.where(F.col("orders") >= needed).withColumn("size", F.size("items").cast("int"))
    return sets.select("items", "size", F.col("orders").cast("long")), n


def lift(together: str, baskets: int, left: str, right: str) -> Column:
    """``together * baskets / (left * right)`` to 6 places; products of counts pass 64 bits, so they are decimals."""
    count = "decimal(18,0)"
    return ratio(F.col(together).cast(count) * F.lit(baskets).cast(count), F.col(left).cast(count) * F.col(right).cast(count), 6).alias("lift")


def frequent_itemsets(sales: DataFrame, min_support: float = 0.001) -> DataFrame:
    """All product sets in at least max(2, min_support * N) baskets, with support to 6 places."""
    sets, n = frequent_sets(sales, min_support)
    return sets.withColumn("support", ratio("orders", F.lit(n), 6))


def association_rules(sales: DataFrame, min_support: float = 0.001, min_confidence: str = "0.1") -> DataFrame:
    """Rules (S without y) -> y for every frequent set S of size >= 2, with exact confidence and lift."""
    sets, n = frequent_sets(sales, min_support)
    sets = materialize(sets)
    counts = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("antecedent_orders"))
    singles = sets.where(F.col("size") == 1).select(F.col("items")[0].alias("consequent"),
                                                    F.col("orders").alias("consequent_orders"))
    candidates = (sets.where(F.col("size") >= 2)
                  .select("items", "orders", F.explode("items").alias("consequent"))
                  .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    rules = (candidates.join(counts, "antecedent").join(broadcast_if_small(singles), "consequent"))
    cut = Fraction(min_confidence)
    keep = F.col("orders") * cut.denominator >= F.col("antecedent_orders") * cut.numerator
    return rules.where(keep).select(
        "antecedent", "consequent",
        ratio("orders", F.lit(n), 6).alias("support"),
        ratio("orders", "antecedent_orders", 6).alias("confidence"),
        lift("orders", n, "antecedent_orders", "consequent_orders"))


def pair_counts(basket_df: DataFrame, needed: int) -> DataFrame:
    """(product_a, product_b, pair_orders) for each two products that at least ``needed`` baskets hold, a < b.

    An order has few lines, so its pairs are few too; they are counted before they are shuffled.
    """
    items = basket_df.select(F.array_sort("items").alias("items"))
    after = lambda item, place: F.transform(F.slice("items", place + 2, F.size("items")), lambda other: F.struct(item.alias("product_a"), other.alias("product_b")))
    return (items.select(F.inline(F.flatten(F.transform("items", after)))).groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("pair_orders")).where(F.col("pair_orders") >= needed))


def frequent_product_pairs(sales: DataFrame, min_support: float = 0.0005) -> DataFrame:
    """Product pairs in at least max(2, min_support * N) baskets, with support, confidence and lift."""
    basket_df = materialize(baskets(sales))
    n = basket_df.count()
    singles = materialize(basket_df.select(F.explode("items").alias("p")).groupBy("p").agg(F.count(F.lit(1)).alias("o")))
    a = singles.select(F.col("p").alias("product_a"), F.col("o").alias("orders_a"))
    b = singles.select(F.col("p").alias("product_b"), F.col("o").alias("orders_b"))
    joined = (pair_counts(basket_df, min_count(min_support, n))
              .join(broadcast_if_small(a), "product_a").join(broadcast_if_small(b), "product_b"))
    return joined.select(
        "product_a", "product_b", "pair_orders",
        ratio("pair_orders", F.lit(n), 6).alias("support"),
        ratio("pair_orders", "orders_a", 6).alias("confidence_a_to_b"),
        ratio("pair_orders", "orders_b", 6).alias("confidence_b_to_a"),
        lift("pair_orders", n, "orders_a", "orders_b"))


def copurchase_product_components(sales: DataFrame, min_pair_orders: int = 3) -> DataFrame:
    """Products linked by at least ``min_pair_orders`` shared baskets: component id, size and degree."""
    links = materialize(pair_counts(baskets(sales), min_pair_orders).select("product_a", "product_b"))
    labels = connected_components(links, "product_a", "product_b")
    degree = (links.select(F.col("product_a").alias("node")).unionAll(links.select(F.col("product_b").alias("node")))
              .groupBy("node").agg(F.count(F.lit(1)).alias("degree")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component").join(degree, "node")
            .select(F.col("node").alias("product_key"), F.col("component").alias("component_id"), "component_size", "degree"))
