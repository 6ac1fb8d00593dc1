"""Sums that must agree within a report, or between two reports, whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import jobs


def test_profit_effects_add_up_to_the_change(spark, sf0001):
    rows = jobs.profit_change_drivers(spark, sf0001).collect()
    assert rows
    for r in rows:
        effects = r.volume_effect + r.unit_profit_effect + r.assortment_effect
        assert abs(effects - float(r.profit - r.previous_profit)) < 1e-4


def test_the_revenue_bridge_leads_to_the_marts(spark, sf0001):
    rows = {r.mart: r for r in jobs.mart_revenue_bridge(spark, sf0001).collect()}
    assert len(rows) == 4
    for r in rows.values():
        assert r.booked_revenue + r.copied_revenue - r.excluded_revenue + r.repeated_revenue == r.mart_revenue
    for name in ("customer_360", "product_360"):
        assert getattr(jobs, name)(spark, sf0001).agg(F.sum("total_revenue")).first()[0] == rows[name].mart_revenue


def test_moves_between_countries_keep_the_totals(spark, sf0001):
    sums = jobs.revenue_by_country_at_order(spark, sf0001).agg(
        *[F.sum(c).alias(c) for c in ("lines_at_order", "lines_now", "revenue_at_order", "revenue_now")]).first()
    assert sums.lines_at_order == sums.lines_now > 0 and sums.revenue_at_order == sums.revenue_now


def test_countries_persona_moves_add_up_to_all(spark, sf0001):
    personas = ("persona_before", "persona_after")
    by_country = jobs.persona_transitions_by_country(spark, sf0001).groupBy(*personas).agg(F.sum("customers").alias("customers"))
    whole = jobs.persona_transitions(spark, sf0001).select(*personas, "customers")
    assert sorted(map(str, by_country.collect())) == sorted(map(str, whole.collect())) != []
