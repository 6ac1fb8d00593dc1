"""Models: held-out accuracy against simple baselines, and the shape of their outputs."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.operators.customers import customer_metrics
from starmart.plans import jobs
from starmart.sources import read_star


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_kmeans_segments_assign_every_customer_to_its_nearest_centre(spark, folder):
    seg = jobs.rfm_kmeans_segments(spark, folder, k=5)
    rows = seg.collect()
    assert len(rows) == jobs.customer_360(spark, folder).count()
    assert {r.segment for r in rows} <= set(range(5))
    again = {(r.customer_key, r.customer_name): r.segment for r in jobs.rfm_kmeans_segments(spark, folder).collect()}
    assert again == {(r.customer_key, r.customer_name): r.segment for r in rows}
    worst = max(r.recency_months for r in rows if r.recency_months is not None) + 1
    points = np.array([[worst if r.recency_months is None else r.recency_months, np.log1p(r.total_orders),
                        np.sign(profit := float(r.total_profit or 0)) * np.log1p(abs(profit))] for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    segment = np.array([r.segment for r in rows])
    centres = np.array([points[segment == s].mean(axis=0) for s in range(5)])
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (distances.argmin(axis=1) == segment).mean() > 0.95  # a segment's mean is its centre up to the last step
    assert np.abs(distances[np.arange(len(rows)), segment] - [r.distance for r in rows]).max() < 0.3
    assert np.bincount(segment).min() > 1


def test_churn_model_beats_chance_on_held_out_customers(spark, folder):
    scored = jobs.customer_churn_model(spark, folder)
    stats = scored.agg(F.min("churn_probability"), F.max("churn_probability"), F.first("holdout_auc"),
                       F.count(F.lit(1))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] > 0.55
    s = read_star(spark, folder)
    before = s.sales.where("order_date < date'2025-01-01'")
    assert stats[3] == customer_metrics(before, s.customers, s.products, dt.date(2025, 1, 1)).count()


def test_lifetime_value_model_beats_the_mean(spark, folder):
    r = jobs.customer_lifetime_value_model(spark, folder).first()
    assert r.holdout_rmse < r.baseline_rmse


def test_forecast_beats_same_month_last_year(spark, folder):
    df = jobs.monthly_units_forecast(spark, folder, horizon=6)
    forecast = df.where("is_forecast").collect()
    categories = df.where(~F.col("is_forecast")).select("category").distinct().count()
    assert len(forecast) == 6 * categories
    assert all(r.forecast_units >= 0 for r in forecast)
    assert forecast[0].holdout_wape < forecast[0].seasonal_naive_wape


def test_recommendations_are_new_ranked_products(spark, folder):
    recs = jobs.product_recommendations(spark, folder, k=5)
    rows = recs.collect()
    per_customer = {}
    for r in rows:
        per_customer.setdefault(r.customer_key, []).append(r)
    assert all(len(v) <= 5 for v in per_customer.values())
    for v in per_customer.values():
        v.sort(key=lambda r: r.rank)
        assert [r.rank for r in v] == list(range(1, len(v) + 1))
        assert all(a.score >= b.score for a, b in zip(v, v[1:]))
    sales = spark.read.parquet(os.path.join(folder, "fact_sales.parquet")).where("quantity > 0")
    overlap = recs.join(sales.select("customer_key", "product_key").distinct(), ["customer_key", "product_key"])
    assert overlap.count() == 0
    products = sales.select("product_key").distinct().count()
    assert rows[0].holdout_hit_rate > 3 * 5 / products  # drawing 5 products at random finds 5 / products
