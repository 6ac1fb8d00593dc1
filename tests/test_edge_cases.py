"""Edge cases the generated tables rarely reach, checked against the reference SQL.

Each case writes a small made-up star (order lines, products, customers) to
Parquet and compares every mart with its DuckDB statement over the same files.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from compare import assert_same_rows
from starmart.operators import customers_sql, logistics_sql, products_sql, trends_sql
from starmart.operators.quality import country_spelling_variants
from starmart.plans import jobs
from starmart.sources.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES

D = dt.date
T = dt.datetime(2024, 12, 31)

MARTS = {
    "logistics_by_normalized_country": logistics_sql.LOGISTICS_BY_NORMALIZED_COUNTRY_SQL,
    "customer_360": customers_sql.CUSTOMER_360_SQL,
    "product_360": products_sql.PRODUCT_360_SQL,
    "monthly_trends": trends_sql.MONTHLY_TRENDS_SQL,
    "monthly_trends_dense": trends_sql.MONTHLY_TRENDS_DENSE_SQL,
    "logistics_by_country": logistics_sql.LOGISTICS_BY_COUNTRY_SQL,
    "order_fulfillment": logistics_sql.ORDER_FULFILLMENT_SQL,
}


def m(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def customer(key, first="A", last="B", country="UK", born=D(1980, 5, 5)):
    return (key, key, f"CN{key}", first, last, country, None, None, born, D(2020, 1, 1))


def product(key, cost, name="P", category="Gear", maintenance="No"):
    return (key, key, f"P{key}", name, "C", category, "S", maintenance, m(cost), "L", None)


def line(order, product_key, customer_key, day, amount, qty=1, shipped=None):
    return (order, product_key, customer_key, day, shipped, None, m(amount), qty, None, T)


def _star(spark, folder, sales, products, customers):
    for name, rows, schema in (("fact_sales", sales, FACT_SALES), ("dim_products", products, DIM_PRODUCTS),
                               ("dim_customers", customers, DIM_CUSTOMERS)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


CASES = {
    "empty_fact": ([], [product(1, 5)], [customer(1)]),
    "three_customers_tied": (
        [line("O1", 1, 1, D(2024, 1, 5), 10), line("O2", 1, 2, D(2024, 1, 5), 10),
         line("O3", 1, 3, D(2024, 1, 5), 10)],
        [product(1, 4)], [customer(1), customer(2), customer(3)]),
    "zero_company_profit": (
        [line("O1", 1, 1, D(2024, 1, 5), 20), line("O2", 2, 1, D(2024, 2, 5), 0)],
        [product(1, 10), product(2, 10)], [customer(1)]),
    "negative_company_profit": (
        [line("O1", 1, 1, D(2024, 1, 5), 15), line("O2", 2, 2, D(2024, 2, 5), 1)],
        [product(1, 10), product(2, 30)], [customer(1), customer(2)]),
    "tied_product_profits": (
        [line("O1", 3, 1, D(2024, 1, 5), 20), line("O2", 1, 1, D(2024, 1, 6), 20),
         line("O3", 2, 2, D(2024, 1, 7), 20)],
        [product(1, 10), product(2, 10), product(3, 10)], [customer(1), customer(2)]),
    "null_cost_and_amount": (
        [line("O1", 1, 1, D(2024, 1, 5), None, 2), line("O1", 2, 1, D(2024, 1, 5), 30, 1),
         line("O2", 1, 2, D(2024, 2, 5), 12, None)],
        [product(1, 5), product(2, None)], [customer(1), customer(2)]),
    "zero_previous_month": (
        [line("O1", 1, 1, D(2024, 1, 5), 10), line("O2", 1, 1, D(2024, 2, 5), 20),
         line("O3", 1, 1, D(2024, 4, 5), 25)],
        [product(1, 10)], [customer(1)]),
    "order_in_two_countries": (
        [line("O1", 1, 1, D(2024, 1, 5), 10, 1, D(2024, 1, 20)), line("O1", 1, 2, D(2024, 1, 5), 10, 3, D(2024, 1, 7))],
        [product(1, 1)], [customer(1, country="UK"), customer(2, country="US")]),
    "duplicate_dimension_keys": (
        [line("O1", 1, 1, D(2024, 1, 5), 10, 2, D(2024, 1, 9)), line("O2", 1, 1, D(2024, 3, 5), 10, 1)],
        [product(1, 3), product(1, 4, name="P new"), product(1, 3)],
        [customer(1), customer(1, country="US"), customer(1)]),
    "country_spelling_variants": (
        [line("O1", 1, 1, D(2024, 1, 5), 10, 1, D(2024, 1, 15)), line("O2", 1, 2, D(2024, 1, 6), 10, 2, D(2024, 1, 8)),
         line("O3", 1, 3, D(2024, 1, 7), 10, 3, D(2024, 1, 9)), line("O4", 1, 4, D(2024, 1, 8), 10, 1, D(2024, 1, 9))],
        [product(1, 1)],
        [customer(1, country="France"), customer(2, country=" France"), customer(3, country="france "),
         customer(4, country="France"), customer(5, country="UK")]),
    "null_country_and_birthdate": (
        [line("O1", 1, 1, D(2024, 1, 5), 10, 1, D(2024, 1, 15)), line("O2", 1, 2, None, 10)],
        [product(1, 1)], [customer(1, country=None, born=None), customer(2, last=None, born=D(2000, 2, 29))]),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_marts_on_edge_case(spark, scratch, case):
    folder = _star(spark, scratch, *CASES[case])
    for name, sql in MARTS.items():
        assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)


def test_fewer_customers_than_buckets_get_distinct_scores(spark, scratch):
    folder = _star(spark, scratch, *CASES["three_customers_tied"])
    scores = sorted(r.f_score for r in jobs.customer_360(spark, folder).collect())
    assert scores == [1, 2, 3]


def test_zero_and_negative_company_profit_tiers(spark, scratch):
    zero = _star(spark, os.path.join(scratch, "zero"), *CASES["zero_company_profit"])
    tiers = {r.product_key: r.pareto_tier for r in jobs.product_360(spark, zero).collect()}
    assert tiers == {1: "Long Tail", 2: "Loss Leader"}
    negative = _star(spark, os.path.join(scratch, "neg"), *CASES["negative_company_profit"])
    tiers = {r.product_key: r.pareto_tier for r in jobs.product_360(spark, negative).collect()}
    assert tiers == {1: "Top Tier", 2: "Loss Leader"}


def test_country_spellings_are_compared_by_full_case_folding(spark):
    names = ["Weißrussland", "WEISSRUSSLAND", " weissrussland", "ΕΛΛΑΣ", "ελλας", "France", None]
    rows = country_spelling_variants(spark.createDataFrame([(n,) for n in names], "country string")).collect()
    assert {r.country: (r.normalized_country, r.spellings) for r in rows} == {
        **dict.fromkeys(names[:3], ("weissrussland", 3)), **dict.fromkeys(names[3:5], ("ελλασ", 2))}
