"""Monthly profit trends: month over month and year over year.

The fact table is reduced to one row per month (or day, or category and year)
before any window runs, so the windows see calendar-sized inputs -- a few
hundred months or a few thousand days -- whatever the data volume; a
single-partition window over that is the cheapest plan. Gap-free calendars are
built from the one-row range of dates, never from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.functions import month_start, ratio
from starmart.operators.physical import broadcast_if_small, materialize
from starmart.operators.star_joins import lines_with_products

MONEY_TOTAL = DecimalType(38, 2)
TREND_COLUMNS = (
    "month_start", "sales_year", "sales_month", "monthly_profit", "previous_month_profit",
    "mom_growth_pct", "same_month_last_year_profit", "yoy_growth_pct",
)


def monthly_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Profit per calendar month of dated order lines joined to their products."""
    lines = lines_with_products(sales.where(F.col("order_date").isNotNull()), products)
    return (lines.groupBy(month_start("order_date").alias("month_start"))
            .agg(F.sum("profit_x").cast(MONEY_TOTAL).alias("monthly_profit")))


def growth(df: DataFrame) -> DataFrame:
    """Monthly trends from the profit per month."""
    order = Window.orderBy("month_start")
    return (df
            .withColumn("sales_year", F.year("month_start"))
            .withColumn("sales_month", F.month("month_start"))
            .withColumn("previous_month_profit", F.lag("monthly_profit", 1).over(order))
            .withColumn("same_month_last_year_profit", F.lag("monthly_profit", 12).over(order))
            .withColumn("mom_growth_pct",
                        ratio(F.col("monthly_profit") - F.col("previous_month_profit"),
                              "previous_month_profit", 2, 100))
            .withColumn("yoy_growth_pct",
                        ratio(F.col("monthly_profit") - F.col("same_month_last_year_profit"),
                              "same_month_last_year_profit", 2, 100))
            .select(*TREND_COLUMNS))


def monthly_trends(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row per month with sales; the lags count rows, so a month without sales shifts them."""
    return growth(monthly_profit(sales, products))


def month_calendar(months: DataFrame, column: str = "month_start") -> DataFrame:
    """Every first-of-month date from the earliest to the latest value of ``column``."""
    bounds = months.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias(column))


def monthly_trends_dense(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly trends over a gap-free calendar; empty months have profit 0, lags are calendar offsets."""
    months = materialize(monthly_profit(sales, products))
    return growth(fill_calendar(month_calendar(months), months))


def fill_calendar(calendar: DataFrame, months: DataFrame) -> DataFrame:
    """Calendar months with their profit: 0 for a month without a row, a row's null kept."""
    marked = months.withColumn("_has_row", F.lit(True))
    joined = calendar.join(broadcast_if_small(marked), "month_start", "left")
    profit = F.when(F.col("_has_row").isNull(), F.lit(0).cast(MONEY_TOTAL)).otherwise(F.col("monthly_profit"))
    return joined.select("month_start", profit.alias("monthly_profit"))


def category_monthly_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and profit per (order month, product category) over dated lines."""
    lines = lines_with_products(sales.where(F.col("order_date").isNotNull()), products, ("category",))
    return (lines.groupBy(month_start("order_date").alias("month_start"), "category")
            .agg(F.sum("units_x").cast("long").alias("units"),
                 F.sum("revenue_x").cast(MONEY_TOTAL).alias("revenue"),
                 F.sum("profit_x").cast(MONEY_TOTAL).alias("profit")))


def category_yoy_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly profit per category with growth against the same category's previous calendar year.

    The previous year is matched by value (year minus one), not by row, so a
    missing year gives a null comparison. Both sides hold categories times years.
    """
    lines = lines_with_products(sales.where(F.col("order_date").isNotNull()), products, ("category",))
    yearly = materialize(lines.groupBy("category", F.year("order_date").alias("sales_year"))
                         .agg(F.sum("profit_x").cast(MONEY_TOTAL).alias("profit")))
    before = yearly.select(F.col("category").alias("_category"),
                           (F.col("sales_year") + 1).alias("_year"),
                           F.col("profit").alias("previous_year_profit"))
    joined = yearly.join(broadcast_if_small(before),
                         yearly["category"].eqNullSafe(before["_category"])
                         & (yearly["sales_year"] == before["_year"]), "left")
    return joined.select(
        "category", F.col("sales_year").cast("int"), "profit", "previous_year_profit",
        ratio(F.col("profit") - F.col("previous_year_profit"), "previous_year_profit", 2, 100)
        .alias("yoy_growth_pct"))


def rolling_12_month_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Trailing twelve-month profit and its monthly average over the gap-free calendar."""
    months = materialize(monthly_profit(sales, products))
    dense = fill_calendar(month_calendar(months), months)
    trailing = Window.orderBy("month_start").rowsBetween(-11, Window.currentRow)
    index = F.row_number().over(Window.orderBy("month_start"))
    return (dense
            .withColumn("months_in_window", F.least(index, F.lit(12)).cast("int"))
            .withColumn("rolling_profit", F.sum("monthly_profit").over(trailing).cast(MONEY_TOTAL))
            .withColumn("rolling_avg_profit", ratio("rolling_profit", "months_in_window", 2))
            .select("month_start", "months_in_window", "rolling_profit", "rolling_avg_profit"))


def day_calendar(days: DataFrame, column: str) -> DataFrame:
    """Every date from the earliest to the latest value of ``column``."""
    bounds = days.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(column))


def daily_revenue_moving_average(sales: DataFrame) -> DataFrame:
    """Daily lines and revenue over a gap-free calendar with a trailing seven-day average.

    Lines are reduced to one row per day before the calendar join, so the
    window spans calendar days, never order lines.
    """
    daily = materialize(sales.where(F.col("order_date").isNotNull())
                        .groupBy("order_date")
                        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("revenue")))
    dense = (day_calendar(daily, "order_date").join(broadcast_if_small(daily), "order_date", "left")
             .select("order_date",
                     F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                     F.coalesce("revenue", F.lit(0)).cast(MONEY_TOTAL).alias("revenue")))
    trailing = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    index = F.row_number().over(Window.orderBy("order_date"))
    return (dense
            .withColumn("days_in_window", F.least(index, F.lit(7)).cast("int"))
            .withColumn("revenue_ma7", ratio(F.sum("revenue").over(trailing), "days_in_window", 2))
            .select("order_date", "lines", "revenue", "days_in_window", "revenue_ma7"))
