"""Customer purchase behaviour over time: cohorts, repeat gaps, new versus returning.

Order lines are first reduced to one row per (customer, month) or (customer,
day). Per-customer windows then run over those rows, whose number per customer
is bounded by the calendar (months or days in the data), not by how many lines
a customer has, so a wholesale customer with millions of lines still yields a
few hundred rows in its window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.config import DEFAULTS
from starmart.functions import as_date, month_boundaries, month_start, ratio
from starmart.operators.physical import join_small

MONEY_TOTAL = DecimalType(38, 2)


def customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer_key, order month) with dated lines, with the month's revenue
    and the customer's first month."""
    monthly = (sales.where(F.col("order_date").isNotNull())
               .groupBy("customer_key", month_start("order_date").alias("month_start"))
               .agg(F.sum("sales_amount").alias("revenue")))
    first = F.min("month_start").over(Window.partitionBy("customer_key"))
    return monthly.withColumn("first_month", first)


def new_vs_returning_revenue(sales: DataFrame) -> DataFrame:
    """Per month: buyers and revenue of customers in their first purchase month versus returning ones."""
    cm = customer_months(sales)
    is_new = F.col("month_start") == F.col("first_month")
    zero = F.lit(0).cast(MONEY_TOTAL)
    return (cm.groupBy("month_start")
            .agg(F.count_if(is_new).alias("new_customers"),
                 F.count_if(~is_new).alias("returning_customers"),
                 F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), zero).cast(MONEY_TOTAL).alias("new_revenue"),
                 F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), zero).cast(MONEY_TOTAL)
                 .alias("returning_revenue")))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each monthly acquisition cohort that orders in each later month."""
    cm = (customer_months(sales)
          .select("customer_key", F.col("first_month").alias("cohort_month"),
                  month_boundaries("first_month", "month_start").alias("months_since_first")))
    active = (cm.groupBy("cohort_month", "months_since_first")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = (active.where(F.col("months_since_first") == 0)
            .select("cohort_month", F.col("active_customers").alias("cohort_size")))
    return (active.join(size, "cohort_month")
            .select("cohort_month", "months_since_first", "cohort_size", "active_customers",
                    ratio("active_customers", "cohort_size", 6).alias("retention_rate")))


def repeat_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Per customer: distinct purchase days, first and last day, mean and longest gap between days.

    The mean gap is the span over the number of gaps, exact to 6 places.
    """
    days = sales.where(F.col("order_date").isNotNull()).select("customer_key", "order_date").distinct()
    previous = F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date"))
    gaps = days.withColumn("gap", F.datediff("order_date", previous))
    rolled = (gaps.groupBy("customer_key")
              .agg(F.count(F.lit(1)).alias("purchase_days"),
                   F.min("order_date").alias("first_order_date"),
                   F.max("order_date").alias("last_order_date"),
                   F.max("gap").cast("int").alias("max_gap_days")))
    span = F.datediff("last_order_date", "first_order_date")
    return rolled.select("customer_key", "purchase_days", "first_order_date", "last_order_date",
                         ratio(span, F.col("purchase_days") - 1, 6).alias("avg_gap_days"),
                         "max_gap_days")


def time_to_second_purchase(sales: DataFrame, customers: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Per country and number of days: customers who then buy again, and the share that has not by then (Kaplan-Meier estimate).

    A customer counts from the first purchase day until the next one, or until
    ``as_of`` without one. ``customers`` has one row per key; a null country is a
    group of its own. Windows run over one row per country and number of days.
    """
    days = sales.where(F.col("order_date") < as_date(as_of)).select("customer_key", "order_date").distinct()
    # distinct days are as many as the calendar has, so a customer's fit in one row
    first_two = days.groupBy("customer_key").agg(F.slice(F.sort_array(F.collect_list("order_date")), 1, 2).alias("days"))
    followed = first_two.select("customer_key", (F.size("days") > 1).alias("back"), F.datediff(
        F.coalesce(F.try_element_at("days", F.lit(2)), as_date(as_of)), F.col("days")[0]).alias("days"))
    ended = (join_small(followed, customers.select("customer_key", "country"), "customer_key", source=customers)
             .groupBy("country", "days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("back").alias("returned")))
    later = Window.partitionBy("country").orderBy(F.col("days").desc())
    at_risk = ended.withColumn("at_risk", F.sum("ended").over(later)).where("returned > 0")
    so_far = Window.partitionBy("country").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return at_risk.select("country", "days", "at_risk", "returned", F.round(left, 6).alias("not_returned_share"))
