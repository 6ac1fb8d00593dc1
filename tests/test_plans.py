"""Physical plans: everything stays in the JVM, and global orderings split across tasks."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from starmart.operators import customers as cu
from starmart.operators import products as pr
from starmart.operators.physical import materialize
from starmart.operators.ranking import SortKey, add_ntile
from starmart.plans import jobs
from starmart.sources import read_star


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["customer_360", "product_360", "monthly_trends", "logistics_by_country",
                                  "validate_star", "fact_duplicate_report", "ingest_landed_sales_csv",
                                  "customer_dimension_upsert", "frequent_product_pairs"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def _split_by_range(df):
    plan = _plan(df)
    specs = set(re.findall(r"windowspecdefinition\(([^,]+),", plan))
    return len(specs) == 1 and all(spec.startswith("_range") for spec in specs) and "hashpartitioning(_range" in plan


def test_each_quintile_is_numbered_within_ranges(spark, sf001):
    s = read_star(spark, sf001)
    metrics = materialize(cu.customer_metrics(s.sales, s.customers, s.products))
    for key in (SortKey("recency_months", descending=True, nulls_first=False), SortKey("total_orders"), SortKey("total_profit")):
        scored = add_ntile(metrics, [key, *cu.TIE_BREAK], "score", 5, n=metrics.count(), rows_per_range=300)
        assert _split_by_range(scored)
    assert _split_by_range(cu.customer_360(s.sales, s.customers, s.products, rows_per_range=300))


def test_the_running_profit_is_summed_within_ranges(spark, sf001):
    s = read_star(spark, sf001)
    assert _split_by_range(pr.product_360(s.sales, s.products, rows_per_range=50))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.logistics_by_country(spark, sf001))
    assert "ReadSchema: struct<order_number:string,customer_key:bigint,order_date:date,shipping_date:date," \
           "quantity:int>" in plan
    assert "BroadcastHashJoin" in plan


def test_pareto_curve_ends_at_company_profit(spark, sf001):
    curve = jobs.pareto_tiers(spark, sf001).orderBy(
        F.col("total_profit").desc_nulls_last(), "product_key", "category", "product_name", "requires_maintenance")
    last = curve.collect()[-1]
    assert last.company_grand_profit is not None
    assert last.running_total_profit == last.company_grand_profit
