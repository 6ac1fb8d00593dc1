"""Estimates against exact answers within their stated bounds; co-purchase components against union-find."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import duckdb

from starmart.plans import jobs


def _rows(folder, sql):
    con = duckdb.connect()
    for t in ("fact_sales", "dim_customers", "dim_products"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


def test_distinct_buyers_within_five_percent(spark, data_root):
    for folder in _folders(data_root):
        exact = dict(_rows(folder, "SELECT date_trunc('month', order_date)::DATE, count(DISTINCT customer_key) "
                                   "FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"))
        got = {r.month_start: r.distinct_buyers_estimate
               for r in jobs.approx_distinct_buyers_by_month(spark, folder).collect()}
        assert set(got) == set(exact)
        for month, n in exact.items():
            assert abs(got[month] - n) <= 0.05 * n


def test_shipping_quantiles_rank_within_one_percent(spark, data_root):
    for folder in _folders(data_root):
        days = defaultdict(list)
        for country, d in _rows(folder, "SELECT c.country, s.shipping_date - s.order_date FROM fact_sales s "
                                        "JOIN dim_customers c ON s.customer_key = c.customer_key "
                                        "WHERE s.order_date IS NOT NULL AND s.shipping_date IS NOT NULL "
                                        "AND c.country IS NOT NULL"):
            days[country].append(d)
        got = {r.country: r for r in jobs.approx_days_to_ship_quantiles(spark, folder).collect()}
        assert set(got) == set(days)
        for country, values in days.items():
            values.sort()
            n = len(values)
            assert got[country].lines == n
            for q, v in ((0.5, got[country].p50_days), (0.9, got[country].p90_days), (0.99, got[country].p99_days)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters_meet_both_bounds(spark, data_root):
    for folder in _folders(data_root):
        units = dict(_rows(folder, "SELECT product_key, sum(quantity) FROM fact_sales WHERE quantity > 0 GROUP BY 1"))
        total = sum(units.values())
        got = {r.product_key: r for r in jobs.approx_top_products_by_units(spark, folder).collect()}
        for key, u in units.items():
            if u >= 0.01 * total:
                assert key in got
            if u < 0.009 * total:
                assert key not in got
        for key, r in got.items():
            assert abs(r.units_estimate - units[key]) <= 0.001 * total
            assert abs(r.share_estimate - r.units_estimate * 100 / total) < 1e-9


def test_sampled_profit_is_within_a_tenth_of_all_absolute_profit(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = {c: (n, float(p), float(size)) for c, n, p, size in _rows(
        folder, "SELECT p.category, count(*), sum(s.sales_amount - p.cost * s.quantity), "
                "sum(abs(s.sales_amount - p.cost * s.quantity)) FROM fact_sales s JOIN dim_products p "
                "ON s.product_key = p.product_key WHERE s.sales_amount IS NOT NULL AND s.quantity IS NOT NULL "
                "AND p.cost IS NOT NULL GROUP BY 1")}
    for seed in (7, 11):
        got = {r.category: r for r in jobs.sampled_category_profit(spark, folder, seed=seed).collect()}
        for category, r in got.items():
            n, profit, size = exact[category]
            if n >= 100_000:
                assert abs(r.profit_estimate - profit) <= 0.1 * size
            assert abs(r.profit_estimate - profit) <= 4 * size / math.sqrt(0.01 * n)
            assert abs(r.sampled_lines - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def _union_find_components(folder, min_pair_orders=3):
    pairs = _rows(folder, "WITH b AS (SELECT DISTINCT order_number, product_key FROM fact_sales) "
                          "SELECT x.product_key, y.product_key FROM b x JOIN b y ON x.order_number = y.order_number "
                          f"AND x.product_key < y.product_key GROUP BY 1, 2 HAVING count(*) >= {min_pair_orders}")
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    degree = Counter()
    for a, b in pairs:
        degree[a] += 1
        degree[b] += 1
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in degree:
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        for node in nodes:
            out[node] = (min(nodes), len(nodes), degree[node])
    return out


def test_copurchase_components_match_union_find(spark, data_root):
    for folder in _folders(data_root):
        want = _union_find_components(folder)
        got = {r.product_key: (r.component_id, r.component_size, r.degree)
               for r in jobs.copurchase_product_components(spark, folder).collect()}
        assert got == want
