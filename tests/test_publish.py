"""Publishing the marts, the curated order-line table, schema enforcement and month backfill."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from starmart.plans import jobs, publish, publish_sql
from starmart.sources import SchemaMismatch, read_table


def test_publish_bi_marts_writes_four_tables(spark, sf0001, scratch):
    result = {r.table_name: r.row_count for r in publish.publish_bi_marts(spark, sf0001, scratch,
                                                                          display_names=True).collect()}
    assert set(result) == {"customer_360", "product_360", "monthly_trends", "logistics_by_country"}
    for name, rows in result.items():
        assert spark.table(f"starmart.{name}").count() == rows
        assert rows == getattr(jobs, name)(spark, sf0001).count()
    assert "Customer Name" in spark.table("starmart.customer_360_display").columns
    again = {r.table_name: r.row_count for r in publish.publish_bi_marts(spark, sf0001, scratch).collect()}
    assert again == result
    assert sorted(spark.table("starmart.product_360").collect()) == sorted(jobs.product_360(spark, sf0001).collect())


def test_curated_fact_keeps_every_row(spark, sf0001, scratch):
    written = publish.write_fact_by_order_month(spark, sf0001, scratch)
    source = read_table(spark, sf0001, "fact_sales")
    agg = [F.count(F.lit(1)), F.sum("sales_amount"), F.sum("quantity")]
    assert written.agg(*agg).collect() == source.agg(*agg).collect()
    assert written.columns[-1] == "order_month"
    assert written.where(F.col("order_date").isNull() & F.col("order_month").isNotNull()).count() == 0
    bad = written.where(F.col("order_month") != F.trunc("order_date", "month")).count()
    assert bad == 0


def test_read_rejects_a_mismatched_schema(spark, scratch):
    # A made-up order-line file whose quantity column has the wrong type.
    table = pa.table({"order_number": ["SO1"], "product_key": [1], "customer_key": [2],
                      "order_date": pa.array([None], pa.date32()), "shipping_date": pa.array([None], pa.date32()),
                      "due_date": pa.array([None], pa.date32()), "sales_amount": pa.array([None], pa.decimal128(18, 2)),
                      "quantity": ["3"], "price": pa.array([None], pa.decimal128(18, 2)),
                      "loaded_at": pa.array([None], pa.timestamp("us"))})
    pq.write_table(table, os.path.join(scratch, "fact_sales.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "fact_sales")


def test_backfill_replaces_only_its_month(spark, sf001, scratch):
    sales = read_table(spark, sf001, "fact_sales")
    path = publish.write_curated_fact(sales, scratch)
    before = {r[0]: r[1] for r in publish.read_curated(spark, path).groupBy("order_month").count().collect()}
    month = "2024-06-01"
    first = publish.backfill_order_month(spark, sales, path, month).collect()
    second = publish.backfill_order_month(spark, sales, path, month).collect()
    assert sorted(first) == sorted(second)
    expected = publish.collapse_copies(
        sales.where((F.col("order_date") >= F.lit(month).cast("date"))
                    & (F.col("order_date") < F.add_months(F.lit(month).cast("date"), 1)))).collect()
    assert sorted(first) == sorted(expected)
    after = {r[0]: r[1] for r in publish.read_curated(spark, path).groupBy("order_month").count().collect()}
    changed = {k for k in set(before) | set(after) if before.get(k) != after.get(k)}
    assert {str(k) for k in changed} <= {month}


@pytest.mark.parametrize("name", ["publish_bi_marts", "write_fact_by_order_month", "backfill_order_month"])
def test_write_jobs_match_reference(spark, sf001, scratch, name):
    sql = getattr(publish_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, sf001, root=scratch), sf001, sql)


def test_schema_check_accepts_lossless_reads_only():
    from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

    from starmart.sources.star import check_schema
    declared = StructType([StructField("k", LongType()), StructField("t", TimestampType())])
    check_schema(StructType([StructField("k", IntegerType()), StructField("t", TimestampType())]), declared, "x")
    with pytest.raises(SchemaMismatch):
        check_schema(StructType([StructField("k", StringType()), StructField("t", TimestampType())]), declared, "x")
    with pytest.raises(SchemaMismatch):
        check_schema(StructType([StructField("t", TimestampType()), StructField("k", LongType())]), declared, "x")
