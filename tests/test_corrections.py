"""Cases in which reports once went wrong: null categories, equal ratios, large counts, single orders, exports without a load time."""

import datetime as dt
import os
from decimal import Decimal

from starmart.operators.baskets import frequent_product_pairs, lift
from starmart.operators.reports import margin_roi_correlation
from starmart.sources import read_csv_table
from starmart.sources.schemas import TABLES


def sales(spark, rows):
    """Made-up order lines from (order, product, date, quantity)."""
    full = [(o, p, 1, d, None, None, Decimal("1.00"), q, Decimal("1.00"), dt.datetime(2024, 1, 1)) for o, p, d, q in rows]
    return spark.createDataFrame(full, TABLES["fact_sales"])


def test_correlation_is_null_when_all_ratios_are_equal(spark):
    money = [(Decimal(k) / 10, Decimal(k * 3) / 10, Decimal(k * 2) / 10) for k in (1, 2, 7)]
    rows = spark.createDataFrame(money, "total_profit decimal(18,2), total_revenue decimal(18,2), total_cost decimal(18,2)")
    assert margin_roi_correlation(rows).first()["correlation"] is None


def test_lift_of_counts_beyond_64_bits(spark):
    row = spark.createDataFrame([(10**9, 10**10, 10**9)], "t long, a long, b long")
    assert row.select(lift("t", 10**10, "a", "b")).first()[0] == 1.0


def test_pairs_of_a_single_order(spark):
    day = dt.date(2024, 1, 1)
    assert frequent_product_pairs(sales(spark, [("SO1", 1, day, 1), ("SO1", 2, day, 1)])).count() == 0


def test_export_without_a_load_time(spark, scratch):
    # a made-up export line
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w") as out:
        out.write("order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price\n"
                  "SO1,10,20,2024-01-02,2024-01-05,2024-01-09,12.50,2,6.25\n")
    row = read_csv_table(spark, path, "fact_sales").first()
    assert row["loaded_at"] is None and row["sales_amount"] == Decimal("12.50")
