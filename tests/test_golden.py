"""A nine-line star with hand-derived results for the four marts.

The rows are made up for this test; they reach the nulls, orphans and exact
thresholds that generated data rarely hits. Expected values were derived by hand
from the report definitions with ``as_of`` 2023-02-28.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart.operators import customers as cu
from starmart.operators import logistics as lo
from starmart.operators import products as pr
from starmart.operators import trends as tr
from starmart.sources.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES

AS_OF = dt.date(2023, 2, 28)
D = dt.date


def _money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


@pytest.fixture(scope="module")
def star(spark):
    customers = [
        (1, 1, "CN1", "Ada", "Stone", "UK", None, None, D(2000, 2, 29), D(2020, 1, 1)),
        (2, 2, "CN2", "Bo", None, "UK", None, None, D(2003, 3, 1), D(2020, 1, 1)),
        (3, 3, "CN3", "Cy", "Reed", "US", None, None, None, D(2020, 1, 1)),
        (4, 4, "CN4", "Di", "Park", None, None, None, D(1953, 2, 28), D(2020, 1, 1)),
        (5, 5, "CN5", "Ed", "Moss", "US", None, None, D(1983, 3, 1), D(2020, 1, 1)),
        (6, 6, "CN6", "Flo", "Vale", "US", None, None, D(1970, 1, 1), D(2020, 1, 1)),
    ]
    products = [
        (1, 1, "P1", "Kayak", "C1", "Boats", "S", "Yes", _money(100), "L", None),
        (2, 2, "P2", "Paddle", "C2", "Gear", "S", "No", _money(10), "L", None),
        (3, 3, "P3", "Chart", "C2", "Gear", "S", "No", _money(0), "L", None),
        (4, 4, "P4", "Cap", "C3", "Clothing", "S", "No", _money(8), "L", None),
        (5, 5, "P5", "Rope", "C2", "Gear", "S", "No", _money(3), "L", None),
    ]
    t = dt.datetime(2023, 3, 1)
    sales = [
        ("A1", 1, 1, D(2022, 1, 31), D(2022, 2, 7), None, _money(180), 1, None, t),
        ("A1", 2, 1, D(2022, 1, 31), D(2022, 2, 8), None, _money(30), 2, None, t),
        ("A2", 1, 1, D(2022, 2, 1), D(2022, 2, 8), None, _money(180), 1, None, t),
        ("A3", 2, 2, D(2022, 2, 15), D(2022, 2, 16), None, _money(15), 1, None, t),
        ("A4", 3, 3, D(2022, 4, 10), None, None, _money(45), 1, None, t),
        ("A5", 4, 4, D(2023, 1, 5), D(2023, 1, 15), None, _money(11), 2, None, t),
        ("A6", 1, 5, None, D(2023, 1, 20), None, _money(180), 1, None, t),
        ("A7", 99, 5, D(2023, 2, 1), D(2023, 2, 4), None, _money(50), 3, None, t),
        ("A8", 2, 99, D(2023, 2, 2), D(2023, 2, 5), None, _money(15), 1, None, t),
    ]
    return (spark.createDataFrame(sales, FACT_SALES), spark.createDataFrame(products, DIM_PRODUCTS),
            spark.createDataFrame(customers, DIM_CUSTOMERS))


def test_customer_360_golden(star):
    sales, products, customers = star
    rows = {r.customer_key: r for r in cu.customer_360(sales, customers, products, AS_OF).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[2].customer_name == "Bo "
    expect = {
        1: (23, "20-29", 2, 4, 12, 1, 390, 170, 195.0, 390.0, "155", "At Risk (Can't Lose)", 175, 97.14),
        2: (19, "Under 20", 1, 1, 12, 0, 15, 5, 15.0, 15.0, "212", "Needs Attention", 175, 2.86),
        3: (None, "70 and above", 1, 1, 10, 0, 45, 45, 45.0, 45.0, "323", "Needs Attention", 125, 36.0),
        4: (70, "70 and above", 1, 2, 1, 0, 11, -5, 11.0, 11.0, "431", "Needs Attention", -5, 100.0),
        5: (39, "30-39", 1, 1, None, None, 180, 80, 180.0, None, "544", "Champions", 125, 64.0),
    }
    for key, e in expect.items():
        r = rows[key]
        got = (r.age, r.age_group, r.total_orders, r.total_items_bought, r.recency_months, r.lifespan_months,
               r.total_revenue, r.total_profit, r.avg_order_value, r.avg_monthly_spend, r.rfm_code,
               r.customer_persona, r.country_grand_total_profit, r.profit_contribution_pct)
        want = e[:6] + (_money(e[6]), _money(e[7])) + e[8:12] + (_money(e[12]), e[13])
        assert got == want, key


def test_product_360_golden(star):
    sales, products, _ = star
    rows = {r.product_key: r for r in pr.product_360(sales, products).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    expect = {
        1: (3, 3, 540, 300, 240, 180.0, 100.0, 44.44, 80.0, 80.0, 80.0, "Excellent Efficiency", "Top Tier"),
        3: (1, 1, 45, 0, 45, 45.0, 0.0, 100.0, None, 15.0, 95.0, "Low Efficiency", "Mid Tier"),
        2: (3, 4, 60, 40, 20, 15.0, 10.0, 33.33, 50.0, 6.6667, 101.67, "High Efficiency", "Long Tail"),
        4: (1, 2, 11, 16, -5, 5.5, 8.0, -45.45, -31.25, -1.6667, 100.0, "LOSS LEADER", "Loss Leader"),
    }
    for key, e in expect.items():
        r = rows[key]
        got = (r.order_count, r.total_units_sold, r.total_revenue, r.total_cost, r.total_profit,
               r.average_selling_price, r.average_unit_cost, r.profit_margin_pct, r.roi_pct,
               r.profit_contribution_pct, r.cumulative_profit_pct, r.product_status, r.pareto_tier)
        want = e[:2] + tuple(_money(x) for x in e[2:5]) + e[5:]
        assert got == want, key


def test_monthly_trends_golden(star):
    sales, products, _ = star
    rows = [(r.month_start, r.monthly_profit, r.previous_month_profit, r.mom_growth_pct,
             r.same_month_last_year_profit)
            for r in tr.monthly_trends(sales, products).orderBy("month_start").collect()]
    assert rows == [
        (D(2022, 1, 1), _money(90), None, None, None),
        (D(2022, 2, 1), _money(85), _money(90), -5.56, None),
        (D(2022, 4, 1), _money(45), _money(85), -47.06, None),
        (D(2023, 1, 1), _money(-5), _money(45), -111.11, None),
        (D(2023, 2, 1), _money(5), _money(-5), -200.0, None),
    ]
    dense = {r.month_start: r for r in tr.monthly_trends_dense(sales, products).collect()}
    assert len(dense) == 14
    assert dense[D(2022, 3, 1)].monthly_profit == _money(0)
    assert dense[D(2023, 1, 1)].yoy_growth_pct == -105.56
    assert dense[D(2023, 2, 1)].yoy_growth_pct == -94.12


def test_logistics_golden(star):
    sales, _, customers = star
    rows = {r.country: tuple(r)[1:] for r in lo.logistics_by_country(sales, customers).collect()}
    assert rows == {
        "UK": (5.333333, 1, 0.333333, 3, 5, 1.666667),
        "US": (3.0, 0, 0.0, 3, 5, 1.666667),
    }
