"""Cheap estimates for dashboards that refresh on every load.

* Distinct buyers per month use HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation: sketches merge by register maximum, so the
  estimate does not depend on input order or partitioning.
* Shipping-day quantiles use ``percentile_approx`` with accuracy 10,000, a
  mergeable summary whose rank error is at most n/10,000; partial aggregation
  keeps a country with a third of all lines off a single task.
* Heavy-hitter products are counted exactly per product with partial
  aggregation: memory per task is bounded by the number of products, which
  grows far slower than order lines, and exact counts meet any error bound.
* Category profit from a 1% Bernoulli sample of joined lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import days_between, month_start
from starmart.operators.physical import broadcast_if_small, join_small, materialize
from starmart.operators.star_joins import customer_countries, product_cost_lookup


def approx_distinct_buyers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and an estimate of distinct buying customers per order month."""
    return (sales.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("customer_key", rsd).cast("double").alias("distinct_buyers_estimate")))


def approx_days_to_ship_quantiles(sales: DataFrame, customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line shipping days per customer country.

    A line joined to ``k`` records of its customer in one country counts ``k``
    times, so the collapsed (key, country) lookup is expanded back to its
    record count (a small, bounded replication).
    """
    dated = sales.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    lookup = customer_countries(customers).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_customer_rows"))))
    lines = (join_small(dated, lookup, "customer_key", source=customers)
             .withColumn("days", days_between("order_date", "shipping_date")))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return (lines.groupBy("country")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("country", "lines", F.col("_q")[0].cast("int").alias("p50_days"),
                    F.col("_q")[1].cast("int").alias("p90_days"), F.col("_q")[2].cast("int").alias("p99_days")))


def approx_top_products_by_units(sales: DataFrame, cut_pct: float = 0.95) -> DataFrame:
    """Products selling at least ``cut_pct`` percent of all units on lines with positive quantity.

    Every product at or above 1% is reported and none below 0.9%, since counts are exact.
    """
    positive = sales.where(F.col("quantity") > 0)
    per_product = positive.groupBy("product_key").agg(F.sum("quantity").cast("long").alias("units"))
    total = positive.agg(F.sum("quantity").cast("long").alias("_all"))  # one row
    return (per_product.crossJoin(F.broadcast(total))
            .where(F.col("units") * 100 >= F.col("_all") * F.lit(cut_pct))
            .select("product_key", F.col("units").cast("double").alias("units_estimate"),
                    (F.col("units") * 100 / F.col("_all")).alias("share_estimate")))


def sampled_category_profit(sales: DataFrame, products: DataFrame, fraction: float = 0.01,
                            seed: int | None = None) -> DataFrame:
    """Category profit estimated from a random sample of ``fraction`` of the joined order lines.

    A line's chance grows with its absolute profit, so that few large lines
    don't decide the error: with a chance proportional to |profit| the standard
    error is at most sum(|profit|) / sqrt(fraction * lines). Lines that this
    would give more than certainty leave a part of the sample over, which is
    spread evenly over all lines. Each kept line counts as its profit divided by
    its chance. A line joined to ``k`` records of its product is ``k`` lines.
    """
    lookup = (product_cost_lookup(products.where(F.col("cost").isNotNull()), ("category", "cost"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_product_rows")))))
    priced = sales.where(F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull())
    profit = F.col("sales_amount") - F.col("cost") * F.col("quantity")
    joined = (priced.join(broadcast_if_small(lookup, source=products), "product_key")
              .select("category", profit.cast("double").alias("_profit")))
    sizes = (joined.groupBy(F.col("category").alias("_c"))
             .agg(F.count(F.lit(1)).alias("_lines"), F.sum(F.abs("_profit")).alias("_absolute")))
    sizes = materialize(sizes)
    same = F.col("category").eqNullSafe(F.col("_c"))
    by_size = F.coalesce(F.least(F.lit(1.0), F.abs("_profit") * F.lit(fraction) * F.col("_lines") / F.nullif("_absolute", F.lit(0.0))), F.lit(0.0))
    weighed = joined.join(broadcast_if_small(sizes), same).withColumn("_chance", by_size)
    expected = weighed.groupBy("_c").agg(F.first("_lines").alias("_lines"), F.first("_absolute").alias("_absolute"),
                                         F.sum("_chance").alias("_expected"))
    left = F.greatest(F.lit(0.0), F.lit(fraction) * F.col("_lines") - F.col("_expected"))
    spread = materialize(expected.withColumn("_even", F.coalesce(left / F.nullif(F.col("_lines") - F.col("_expected"), F.lit(0.0)), F.lit(0.0))))
    chance = by_size + (1 - by_size) * F.col("_even")
    kept = joined.join(broadcast_if_small(spread), same).withColumn("_chance", chance).where(F.rand(seed) < F.col("_chance"))
    return (kept.groupBy("category")
            .agg(F.count(F.lit(1)).alias("sampled_lines"), F.sum(F.col("_profit") / F.col("_chance")).alias("profit_estimate")))
