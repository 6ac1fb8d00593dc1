"""Range-split global orderings agree with Spark's single-partition windows."""

from __future__ import annotations

import os
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import customers as cu
from starmart.operators import products as pr
from starmart.operators.ranking import SortKey, add_ntile, add_running_sum
from starmart.sources import read_star


def _table(spark, n=997, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        metric = None if rnd.random() < 0.05 else rnd.choice([1, 2, 2, 3, 5, 8, 8, 8])
        value = None if rnd.random() < 0.05 else Decimal(rnd.randint(-5000, 50000)).scaleb(-2)
        rows.append((i % 700, f"name{i % 7}", metric, value))
    return spark.createDataFrame(rows, "key long, name string, metric int, value decimal(38,2)")


def test_ntile_matches_window_for_many_ranges(spark):
    df = _table(spark)
    keys = [SortKey("metric", descending=True, nulls_first=False), SortKey("key"), SortKey("name")]
    native = F.ntile(5).over(Window.orderBy(*[k.order() for k in keys]))
    want = {(r.key, r.name): r.b for r in df.withColumn("b", native).collect()}
    for rows_per_range in (50, 997, 10_000):
        got = {(r.key, r.name): r.b for r in add_ntile(df, keys, "b", 5, rows_per_range=rows_per_range).collect()}
        assert got == want


def test_ntile_of_a_thousand_ranges(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("key"))
    got = add_ntile(df, [SortKey("key")], "b", 5, rows_per_range=5)
    assert got.where(F.col("b") != F.floor(F.col("key") / 1000) + 1).count() == 0 and got.count() == 5000


def test_ntile_fewer_rows_than_buckets(spark):
    df = _table(spark, n=3)
    keys = [SortKey("key"), SortKey("name")]
    got = sorted(r.b for r in add_ntile(df, keys, "b", 5, rows_per_range=1).collect())
    assert got == [1, 2, 3]


def test_running_sum_matches_window_for_many_ranges(spark):
    df = _table(spark)
    keys = [SortKey("value", descending=True, nulls_first=False), SortKey("key"), SortKey("name")]
    frame = Window.orderBy(*[k.order() for k in keys]).rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.key, r.name): r.run for r in df.withColumn("run", F.sum("value").over(frame)).collect()}
    for rows_per_range in (40, 100_000):
        got = {(r.key, r.name): r.run
               for r in add_running_sum(df, keys, "value", "run", rows_per_range=rows_per_range).collect()}
        assert got == want


def test_marts_do_not_depend_on_range_split(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    s = read_star(spark, folder)
    one = cu.customer_360(s.sales, s.customers, s.products).collect()
    split = cu.customer_360(s.sales.repartition(7), s.customers, s.products, rows_per_range=97).collect()
    assert sorted(one) == sorted(split)
    p_one = pr.product_360(s.sales, s.products).collect()
    p_split = pr.product_360(s.sales.repartition(5), s.products, rows_per_range=31).collect()
    assert sorted(p_one) == sorted(p_split)


def test_quintile_sizes_differ_by_at_most_one(spark, data_root):
    s = read_star(spark, os.path.join(data_root, "sf0.01"))
    scored = cu.customer_360(s.sales, s.customers, s.products, rows_per_range=200)
    for col in ("r_score", "f_score", "m_score"):
        sizes = [r[1] for r in scored.groupBy(col).count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
