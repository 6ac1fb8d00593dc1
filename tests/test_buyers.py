"""Reports on buyers, sequences, levels and prices against SQL and brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from starmart.operators import buyers_sql as sql
from starmart.operators import buyers, duplicates, levels
from starmart.operators.graphs import connected_components
from starmart.operators.sequences import next_product_sequences
from starmart.plans import jobs
from starmart.sources import read_table

EXACT = {"buyers_by_country_category_month": sql.BUYERS_BY_COUNTRY_CATEGORY_MONTH_SQL, "time_to_second_purchase": sql.TIME_TO_SECOND_PURCHASE_SQL,
         "price_sensitivity": sql.PRICE_SENSITIVITY_SQL}


@pytest.mark.parametrize("name", EXACT)
def test_report_equals_its_sql(spark, sf001, name):
    assert assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, EXACT[name]) > 0


def test_repeated_registrations_are_grouped_as_sql_does(spark, sf001, tmp_path):
    customers = read_table(spark, sf001, "dim_customers")
    again = customers.where("customer_key % 5 = 0")  # made-up second and third registrations with typing errors
    second = again.withColumns({"customer_key": F.col("customer_key") + 1_000_000, "last_name": F.concat(F.lit("X"), "last_name")})
    third = again.where("customer_key % 2 = 0").withColumns({"customer_key": F.col("customer_key") + 2_000_000, "last_name": F.concat(F.lit("XYz"), "last_name"),
                                                             "first_name": F.upper("first_name")})
    customers.union(second).union(third).write.parquet(str(tmp_path / "dim_customers.parquet"))
    path = str(tmp_path)
    duckdb_folder = tmp_path / "one"
    duckdb_folder.mkdir()
    spark.read.parquet(f"{path}/dim_customers.parquet").toPandas().to_parquet(duckdb_folder / "dim_customers.parquet")
    assert assert_same_rows(jobs.likely_duplicate_customers(spark, path), str(duckdb_folder), sql.LIKELY_DUPLICATE_CUSTOMERS_SQL) > 400


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_two_texts_within_two_edits_are_found(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "LONG", 14)
    rng = random.Random(2)

    def change(text):  # made-up typing errors
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text))
            text = rng.choice([text[:at] + text[at + 1:], text[:at] + rng.choice("abé") + text[at:], text[:at] + "z" + text[at + 1:]])
        return text
    seeds = ["".join(rng.choice("abc") for _ in range(n)) for n in (8, 11, 13, 14, 15, 16, 17, 18, 25, 40)]
    texts = sorted({change(seed) for seed in seeds for _ in range(25)})
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    want = {(i, j) for (i, a), (j, b) in itertools.combinations(enumerate(texts), 2) if _edits(a, b) <= 2}
    assert {tuple(row) for row in duplicates.alike_texts(table).collect()} == want


def test_components_of_chains_stars_and_loops(spark):
    chain, star, loop = [(i, i + 1) for i in range(100, 160)], [(7, i) for i in range(200, 260)], [(5, 5), (5, 5)]
    found = connected_components(spark.createDataFrame(chain + star + loop, "a long, b long"), "a", "b")
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {5: 5}
    assert dict(map(tuple, found.collect())) == want
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_range_estimates_stay_within_five_percent(spark, sf001, tmp_path):
    sales = read_table(spark, sf001, "fact_sales")
    months = defaultdict(set)
    for month, customer in sales.where("order_date IS NOT NULL").select(F.trunc("order_date", "month"), "customer_key").distinct().collect():
        months[month].add(customer)
    found = jobs.approx_buyers_by_month_range(spark, sf001, str(tmp_path)).collect()
    assert len(found) == len(months) * (len(months) + 1) // 2
    for row in found:
        exact = len(set().union(*(who for month, who in months.items() if row["from_month"] <= month <= row["to_month"])))
        assert abs(row["distinct_buyers_estimate"] - exact) <= 0.05 * exact
    single = {row["to_month"]: row["lines"] for row in found if row["from_month"] == row["to_month"]}
    assert all(row["lines"] == sum(n for month, n in single.items() if row["from_month"] <= month <= row["to_month"]) for row in found)


def test_sequences_equal_a_plain_search(spark):
    rng, start = random.Random(6), dt.date(2024, 1, 1)
    lines = [(c, rng.choice([1, 1, 2, 3, 4, 5]), start + dt.timedelta(rng.randrange(6))) for c in range(30) for _ in range(rng.randrange(1, 9))]
    bought = defaultdict(lambda: defaultdict(set))
    for customer, item, day in lines:
        bought[customer][day].add(item)

    def follows(customer, sequence):
        left = list(sequence)
        for day in sorted(bought[customer]):
            if left and left[0] in bought[customer][day]:
                left.pop(0)
        return not left
    want, often = [], {(): 30}
    while often:
        longer = {s + (p,): sum(follows(c, s + (p,)) for c in bought) for s in often for p in range(1, 6)}
        longer = {s: n for s, n in longer.items() if n >= 6}
        want += [(list(s[:-1]), s[-1], n, round(n / often[s[:-1]] + 1e-12, 6)) for s, n in longer.items() if len(s) > 1]
        often = longer
    table = spark.createDataFrame(lines + lines[:9] + [(1, 9, None)], "customer_key long, product_key long, order_date date")
    assert len(want) > 5
    assert sorted(map(tuple, next_product_sequences(table, 0.2).collect())) == sorted(want)
    assert next_product_sequences(table.limit(0)).count() == 0


def test_cuts_are_the_best_of_all_splits():
    rng = np.random.default_rng(8)
    orders = np.concatenate([rng.poisson([1, 1, 1, 9, 9, 9, 3, 3], (60, 8)), [[0] * 8, [4] * 8, [0, 0, 0, 0, 9, 9, 9, 9]]])

    def plain(row):
        options = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, 8), n) for n in range(8)):
            runs = [row[a:b] for a, b in zip((0, *cuts), (*cuts, 8))]
            options.append((sum(r.sum() * log(r.sum() / len(r)) for r in runs if r.sum()) - log(8) * len(cuts), cuts))
        top = max(score for score, _ in options)
        return list(min((cuts for score, cuts in options if score > top - 1e-9), key=lambda cuts: (len(cuts), cuts)))
    assert levels.best_cuts(orders) == [plain(row) for row in orders]


def test_level_changes_name_the_month_and_both_means(spark):
    months = [dt.date(2024, m, 5) for m in range(1, 13)]
    lines = [(1, f"a{m}-{n}", day) for m, day in enumerate(months) for n in range(2 if m < 6 else 20)] + [(2, f"b{m}", day) for m, day in enumerate(months)]
    table = spark.createDataFrame(lines + lines[:5], "product_key long, order_number string, order_date date")
    assert [tuple(row) for row in levels.product_sales_level_changes(table).collect()] == [(1, dt.date(2024, 7, 1), 2.0, 20.0)]
    assert levels.product_sales_level_changes(table.limit(0)).count() == 0


def test_lines_of_buyers_are_spread_over_more_tasks_the_more_there_are(spark, capsys):
    sales = spark.range(100).selectExpr("concat('o', id div 3) AS order_number", "id % 7 AS customer_key", "id % 5 AS product_key",
                                        "date_add(date'2024-01-01', cast(id AS int)) AS order_date")
    customers = spark.range(7).selectExpr("id AS customer_key", "if(id < 4, 'A', null) AS country")
    products = spark.range(5).selectExpr("id AS product_key", "if(id < 3, 'x', 'y') AS category")
    spread = buyers.buyers_by_country_category_month(sales, customers, products, rows_per_task=9)
    whole = buyers.buyers_by_country_category_month(sales, customers, products)
    spread.explain()
    assert capsys.readouterr().out.count(", 12), REPARTITION_BY_NUM") == 2  # 100 lines, 9 for each task
    assert sorted(map(str, spread.collect())) == sorted(map(str, whole.collect()))
