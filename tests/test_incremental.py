"""Reporting tables kept up to date from arrivals equal a full rebuild, however the arrivals are cut into runs."""

from __future__ import annotations

import datetime as dt
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.config import DEFAULTS
from starmart.operators import dimensions as dm
from starmart.operators.physical import together
from starmart.plans import incremental
from starmart.plans.publish import collapse_copies, reporting_tables
from starmart.sources import read_table
from starmart.sources.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES

SINCE = dt.datetime(2024, 12, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _latest(spark, folder, root):
    runs = incremental.History(spark, folder, root, SINCE, DEFAULTS.as_of, DEFAULTS.sla_days).runs()
    return len(runs), {name: _rows(spark.read.parquet(path)) for name, path in runs[-1]["marts"].items()}


def test_arrivals_give_the_tables_of_a_full_rebuild(spark, sf0001, tmp_path):
    once, often = str(tmp_path / "once"), str(tmp_path / "often")
    report = incremental.incremental_mart_refresh(spark, sf0001, once).collect()
    merged = dm.customer_dimension_upsert(read_table(spark, sf0001, "dim_customers"), read_table(spark, sf0001, "customer_updates"))
    rebuilt = reporting_tables(collapse_copies(read_table(spark, sf0001, "fact_sales")), dm.conform_customer_dimension(merged.drop("last_change_id")),
                               dm.conform_product_dimension(read_table(spark, sf0001, "dim_products")))
    want = {name: _rows(df) for name, df in rebuilt.items()}
    assert _latest(spark, sf0001, once) == (2, want)
    assert {row["table_name"]: row["row_count"] for row in report} == {name: len(rows) for name, rows in want.items()}
    assert all(row["rows_changed"] for row in report)

    assert incremental.incremental_mart_refresh(spark, sf0001, once).collect() == report
    assert _latest(spark, sf0001, once)[0] == 2  # nothing had arrived, so nothing was done

    incremental.incremental_mart_refresh(spark, sf0001, often, until=dt.datetime(2024, 12, 12))
    assert incremental.incremental_mart_refresh(spark, sf0001, often).collect() == report
    assert _latest(spark, sf0001, often) == (3, want)


def test_rows_are_counted_as_added_changed_or_removed(spark, tmp_path):
    def mart(name, rows):
        path = str(tmp_path / name)
        (spark.createDataFrame(rows, "month_start string, monthly_profit int, note string")
         .withColumn("monthly_profit", F.col("monthly_profit").cast("decimal(20,2)")).write.parquet(path))
        return path
    old = mart("old", [("a", 1, None), ("b", 2, "x"), ("c", 3, "x")])
    new = mart("new", [("a", 1, None), ("b", 2, None), ("d", 4, "x"), ("e", None, None)])
    marts = incremental.MARTS
    try:
        incremental.MARTS = {"monthly_trends": marts["monthly_trends"]}
        found = incremental.changes(spark, {"monthly_trends": old}, {"monthly_trends": new}).first()
    finally:
        incremental.MARTS = marts
    assert tuple(found)[:5] == ("monthly_trends", 4, 2, 1, 1) and found["control_total"] == 7


def _table(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def _line(order, product, customer, day, quantity=1):
    return {"order_number": order, "product_key": product, "customer_key": customer, "order_date": day, "shipping_date": day + dt.timedelta(days=quantity),
            "due_date": day, "sales_amount": Decimal(10 * quantity), "quantity": quantity, "price": Decimal(10), "loaded_at": dt.datetime(2024, 6, 1)}


def test_a_run_reads_customers_and_products_once(spark, tmp_path):
    reads = {name: spark.sparkContext.accumulator(0) for name in ("customers", "products")}

    def counted(df, name):
        seen = reads[name]

        @F.udf("string")
        def passed(text):
            seen.add(1)
            return text
        column = "country" if name == "customers" else "product_name"
        return df.withColumn(column, passed.asNondeterministic()(column))

    customers = _table(spark, DIM_CUSTOMERS, *[{"customer_key": k, "customer_id": k, "customer_number": f"C{k}", "first_name": "A", "country": c,
                                                "create_date": dt.date(2020, 1, 1)} for k, c in ((1, "France"), (2, "Italy"), (3, None))])
    products = _table(spark, DIM_PRODUCTS, *[{"product_key": k, "product_id": k, "product_number": f"P{k}", "product_name": f"Lamp {k}", "category_id": "L",
                                              "subcategory": "Lamps", "product_line": "Home", "cost": Decimal(4)} for k in (1, 2)])
    day = dt.date(2024, 5, 1)
    # Order A has only an unknown product at first; B has a known one from the start; one line comes twice.
    first = [_line("A", 9, 1, day), _line("B", 1, 1, day), _line("B", 1, 1, day), _line("C", 2, 3, day)]
    later = [_line("A", 1, 1, day, 2), _line("B", 2, 1, day, 9), _line("B", 1, 1, day), _line("D", 2, 2, day)]
    history = incremental.History(spark, "made up", str(tmp_path))
    for n, lines in enumerate((first, later), 1):
        incremental.take_in(history, _table(spark, FACT_SALES, *lines), counted(customers, "customers"), counted(products, "products"), dt.datetime(2024, 7, n))
        assert {name: read.value for name, read in reads.items()} == {"customers": 3 * n, "products": 2 * n}
    want = reporting_tables(collapse_copies(_table(spark, FACT_SALES, *first, *later)), customers, products)
    assert {name: _rows(spark.read.parquet(path)) for name, path in history.runs()[-1]["marts"].items()} == {name: _rows(df) for name, df in want.items()}


def test_steps_run_at_once_and_fail_together(spark):
    met = threading.Barrier(2, timeout=60)  # opens only when both steps are under way
    assert together(spark, lambda: (met.wait(), spark.range(3).count())[1], lambda: (met.wait(), "b")[1]) == [3, "b"]
    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1, lambda: 1 / 0)
