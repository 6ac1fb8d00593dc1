"""Load jobs: files load once, stopped loads resume, folders stay apart, and written tables hold the reports' rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import dimensions as dm
from starmart.operators import quality as qa
from starmart.plans import jobs, publish
from starmart.sources import read_star, read_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_feed_merges_of_two_folders_stay_apart(spark, sf0001, sf001, scratch):
    for folder in (sf0001, sf001, sf001):
        direct = dm.customer_dimension_upsert(read_table(spark, folder, "dim_customers"),
                                              read_table(spark, folder, "customer_updates"))
        assert rows(jobs.customer_dimension_upsert(spark, folder, scratch)) == rows(direct)
        assert spark.table("starmart.dim_customers").count() == direct.count()


def test_reports_are_read_from_the_tables_they_write(spark, sf001, scratch):
    s = read_star(spark, sf001)
    history = dm.customer_dimension_history(read_table(spark, sf001, "customer_updates"))
    for job, table, direct in [
            (jobs.conform_product_dimension, "dim_products_conformed", dm.conform_product_dimension(s.products)),
            (jobs.conform_customer_dimension, "dim_customers_conformed", dm.conform_customer_dimension(s.customers)),
            (jobs.customer_dimension_history, "dim_customers_history", history),
            (jobs.orphan_fact_lines, "fact_sales_orphans", qa.orphan_fact_lines(s.sales, s.products, s.customers))]:
        assert rows(job(spark, sf001, root=scratch)) == rows(direct) == rows(spark.table(f"starmart.{table}"))
    for job, table in [(jobs.customer_360_conformed, "customer_360_conformed"), (jobs.product_360_conformed, "product_360_conformed")]:
        assert rows(job(spark, sf001, root=scratch)) == rows(spark.table(f"starmart.{table}"))


def test_backfills_stay_in_place_and_touch_no_other_month(spark, sf001, scratch):
    june, july, never = dt.date(2024, 6, 1), dt.date(2024, 7, 1), dt.date(1990, 1, 1)
    before = publish.write_fact_by_order_month(spark, sf001, scratch)
    path = publish.curated_folder(spark, scratch, sf001)
    files = {f for f in before.where(~F.coalesce(F.col("order_month").isin(june, july), F.lit(False)))
             .select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    fixed = {m: rows(jobs.backfill_order_month(spark, sf001, m, scratch)) for m in (june, july)}
    assert jobs.backfill_order_month(spark, sf001, never, scratch).count() == 0
    assert publish.curated_folder(spark, scratch, sf001) == path
    after = publish.read_curated(spark, path)
    for month, lines in fixed.items():
        assert rows(after.where(F.col("order_month") == month).drop("order_month")) == lines
    kept = after.where(~F.coalesce(F.col("order_month").isin(june, july), F.lit(False)))
    assert {f for f in kept.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]} == files


def test_a_month_whose_lines_were_withdrawn_becomes_empty(spark, sf0001, scratch):
    sales = read_table(spark, sf0001, "fact_sales")
    path = publish.write_curated_fact(sales, scratch)
    month = dt.date(2024, 6, 1)
    total = publish.read_curated(spark, path).where(~F.col("order_month").eqNullSafe(F.lit(month))).count()
    left = sales.where(F.trunc("order_date", "month") != month)
    assert publish.backfill_order_month(spark, left, path, month).count() == 0
    assert publish.read_curated(spark, path).count() == total
