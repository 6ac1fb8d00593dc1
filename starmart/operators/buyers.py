"""How many different customers bought, where plain counts don't add up.

Exact figures for every subtotal: each customer's, and each order's, distinct
combinations are brought together once, and every level is counted from them, so
lines are shuffled once for customers and once for orders instead of once per
level. Estimates for any range of months: each month keeps a small sketch of its
customers, and a range merges the sketches of its months.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import month_start
from starmart.operators.physical import broadcast_if_small

LEVELS = ("country", "category", "month_start")
FLAGS = ("all_countries", "all_categories", "all_months")

#: Base-2 logarithm of a sketch's registers: a standard error below 1%, in about 12 kB a month.
SKETCH_SIZE = 14

#: Order lines whose combinations one task holds in memory.
ROWS_PER_TASK = 500_000


def _groups(cells: Column) -> Column:
    """The groups of all eight levels that ``cells`` count in, each once; a column that a group covers whole is null there."""
    def level(whole: tuple[bool, ...]) -> Column:
        def group(cell: Column) -> Column:
            values = [F.when(F.lit(not every), cell[name]).alias(name) for name, every in zip(LEVELS, whole)]
            return F.struct(*values, *[F.lit(every).alias(flag) for flag, every in zip(FLAGS, whole)])
        return F.array_distinct(F.transform(cells, group))
    return F.concat(*map(level, product((False, True), repeat=3)))


def _count_levels(lines: DataFrame, member: str, name: str, parts: int) -> DataFrame:
    """Distinct ``member`` values in every group. A member has few combinations, however many lines.

    Lines are spread over ``parts`` tasks before their combinations are collected.
    """
    cells = lines.select(member, *LEVELS).repartition(parts, member, *LEVELS).distinct()
    per_member = cells.groupBy(member).agg(F.collect_list(F.struct(*LEVELS)).alias("cells"))
    return per_member.select(F.inline(_groups(F.col("cells")))).groupBy(*LEVELS, *FLAGS).agg(F.count(F.lit(1)).alias(name))


def buyers_by_country_category_month(sales: DataFrame, customers: DataFrame, products: DataFrame,
                                     rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Distinct buyers and orders per country, category and month, and for all subtotals.

    ``customers`` and ``products`` have one row per key. Undated lines and lines
    without a customer or product are left out; a null country or category is a
    group of its own. Tasks grow in number, not in size: each takes about
    ``rows_per_task`` lines.
    """
    lines = (sales.where("order_date IS NOT NULL")
             .select("order_number", "customer_key", "product_key", month_start("order_date").alias("month_start"))
             .join(broadcast_if_small(products.select("product_key", "category"), source=products), "product_key")
             .join(broadcast_if_small(customers.select("customer_key", "country"), source=customers), "customer_key"))
    parts = sales.count() // rows_per_task + 1
    none = F.lit(0).cast("long")
    counted = (_count_levels(lines, "customer_key", "buyers", parts).withColumn("orders", none)
               .unionByName(_count_levels(lines, "order_number", "orders", parts).withColumn("buyers", none)))
    return counted.groupBy(*LEVELS, *FLAGS).agg(F.sum("buyers").alias("buyers"), F.sum("orders").alias("orders"))


def month_sketches(sales: DataFrame) -> DataFrame:
    """Per month with order lines: their number, and a sketch of their customers."""
    return (sales.where("order_date IS NOT NULL").groupBy(month_start("order_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("customer_key", F.lit(SKETCH_SIZE)).alias("buyers")))


def buyers_by_month_range(sketches: DataFrame) -> DataFrame:
    """For each two months, from the first to the second: order lines, and about how many customers they have.

    Reads ``month_sketches`` only, one row per month.
    """
    months = sketches.agg(F.collect_list("month_start").alias("months"))  # one row, as long as the calendar
    starts = F.explode(F.filter("months", lambda month: month <= F.col("month_start")))
    pairs = sketches.crossJoin(F.broadcast(months)).select(starts.alias("from_month"), F.col("month_start").alias("to_month"), "lines", "buyers")
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pairs.select("from_month", "to_month", F.sum("lines").over(so_far).alias("lines"),
                        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far)).cast("double").alias("distinct_buyers_estimate"))
