"""CSV exports read with declared schemas, and the star exposed as session views."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql.utils import AnalysisException

from starmart.sources import Star, read_csv_table, register_views
from starmart.sources.schemas import FACT_SALES

HEADER = "order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price,loaded_at"


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_export_round_trips(spark, scratch):
    # Made-up export lines, one with a quoted value after a space and a trailing blank line.
    folder = os.path.join(scratch, "fact_sales")
    _write(folder, "part-1.csv", [
        HEADER,
        'SO1,10,20,2024-01-02,2024-01-05,2024-01-09,12.50,2,6.25,2024-01-03 10:00:00',
        'SO2,11,21,2024-01-03,,2024-01-10, "7.00",1,7.00,2024-01-04 11:30:00',
        "",
    ])
    rows = read_csv_table(spark, folder, "fact_sales").orderBy("order_number").collect()
    assert [r.order_number for r in rows] == ["SO1", "SO2"]
    assert rows[0].sales_amount == Decimal("12.50") and rows[0].order_date == dt.date(2024, 1, 2)
    assert rows[1].shipping_date is None and rows[1].sales_amount == Decimal("7.00")
    assert rows[1].loaded_at == dt.datetime(2024, 1, 4, 11, 30)
    round_trip = os.path.join(scratch, "copy")
    read_csv_table(spark, folder, "fact_sales").write.parquet(round_trip)
    again = spark.read.schema(FACT_SALES).parquet(round_trip).orderBy("order_number").collect()
    assert again == rows


def test_csv_header_must_match_declared_order(spark, scratch):
    folder = os.path.join(scratch, "reordered")
    swapped = HEADER.replace("product_key,customer_key", "customer_key,product_key")
    _write(folder, "part-1.csv", [swapped, "SO1,10,20,2024-01-02,,,1.00,1,1.00,2024-01-03 10:00:00"])
    with pytest.raises(Exception):
        read_csv_table(spark, folder, "fact_sales").collect()


def test_views_answer_sql(spark, sf0001):
    from starmart.sources import read_star

    star = read_star(spark, sf0001)
    register_views(star, prefix="t_")
    n = spark.sql("SELECT count(*) FROM t_fact_sales f JOIN t_dim_products p USING (product_key)").first()[0]
    assert n == star.sales.join(star.products, "product_key").count()
    assert isinstance(star, Star)
    with pytest.raises(AnalysisException):
        spark.sql("SELECT * FROM t_no_such_table").collect()
