"""Safety stock, and the removal of deleted customers' personal data."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows
from starmart.operators import dimensions as dm
from starmart.operators import logistics as lo
from starmart.operators.dimensions_sql import ANONYMIZE_DELETED_CUSTOMERS_SQL, ANONYMIZED_CHANGE_FEED_SQL
from starmart.operators.stock import safety_stock
from starmart.operators.stock_sql import TOP_TIER_SAFETY_STOCK_SQL
from starmart.plans import jobs, publish
from starmart.sources import read_table
from starmart.sources.schemas import CUSTOMER_UPDATES, FACT_SALES


def test_safety_stock_equals_sql_over_every_day(spark, sf001):
    assert assert_same_rows(jobs.top_tier_safety_stock(spark, sf001), sf001, TOP_TIER_SAFETY_STOCK_SQL) > 0


def test_safety_stock_of_a_few_lines(spark):
    def line(order, product, day, units, loaded=1):
        return (order, product, 1, day and dt.date(2024, 12, day), None, None, None, units, None, dt.datetime(2025, 1, loaded))

    sales = spark.createDataFrame([
        line("a", 1, 12, 5), line("a", 1, 12, 5, loaded=2),  # sent twice
        line("b", 1, 18, 4), line("c", 1, 19, 5), line("d", 1, 25, 4), line("e", 1, 26, -9), line("f", 1, None, 99), line("g", 1, 27, None),
        line("h", 2, 31, 3), line("i", 3, 31, 50)], FACT_SALES)
    got = safety_stock(sales, spark.createDataFrame([(1,), (2,), (2,), (4,)], "product_key long"), "2025-01-01")
    # Product 1: 9 units in the week to the 18th and again to the 19th and the 25th; 18 units in 20 days are 6.3 a week.
    assert sorted(map(tuple, got.collect())) == [(1, 9, dt.date(2024, 12, 18), 6.3, 3), (2, 3, dt.date(2024, 12, 31), 21.0, 0)]
    assert safety_stock(sales.limit(0), sales.select("product_key")).isEmpty()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_deleted_customers_lose_their_personal_data(spark, data_root, scratch, size):
    folder = f"{data_root}/{size}"
    written = jobs.anonymize_deleted_customers(spark, folder, scratch)
    assert assert_same_rows(written, folder, ANONYMIZE_DELETED_CUSTOMERS_SQL) > 0
    feed = spark.table(f"{publish.DATABASE}.customer_updates_anonymized")
    assert_same_rows(feed, folder, ANONYMIZED_CHANGE_FEED_SQL)

    again = dm.without_personal_data(written, feed, ("customer_id", "customer_number", *dm.PERSONAL))
    assert again.exceptAll(written).isEmpty() and written.exceptAll(again).isEmpty()
    sales = read_table(spark, folder, "fact_sales")
    before, after = (lo.logistics_by_country(sales, c) for c in (read_table(spark, folder, "dim_customers"), written.drop("erased")))
    assert sorted(map(str, before.collect())) == sorted(map(str, after.collect()))


def test_a_customer_entered_again_keeps_their_data_and_older_versions_are_named(spark, tmp_path):
    def event(change, key, op, day):  # made-up people
        return (change, key, op, dt.datetime(2024, 1, day), dt.datetime(2024, 2, 1), "Ann", "Lee", "France", "M", "F", dt.date(1990, 1, 1))

    updates = spark.createDataFrame([event(1, 1, "delete", 1), event(2, 1, "upsert", 2), event(4, 2, "DELETE", 3), event(3, 2, "upsert", 3),
                                     event(3, 2, "upsert", 3)], CUSTOMER_UPDATES)
    got = dm.without_personal_data(updates, updates).select("customer_key", "first_name", "country", "erased")
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "Ann", "France", False)] * 2 + [(2, None, "France", True)] * 3

    first, _ = publish.publish_table(got, "people", str(tmp_path))
    assert publish.older_versions(spark, str(tmp_path), "people").isEmpty()
    publish.publish_table(got, "people", str(tmp_path))
    assert [r[0].removeprefix("file:") for r in publish.older_versions(spark, str(tmp_path), "people").collect()] == [first]
