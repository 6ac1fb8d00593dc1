"""Report jobs: each reads the star tables under a folder and returns one report.

Every job takes ``(spark, folder)`` and returns a lazy DataFrame over the whole
tables; nothing is collected. Jobs that take ``root`` also write their result
as a table there (by default in the session's warehouse) and return that table. Parameters take the library defaults
(``as_of`` 2025-01-01, ``sla_days`` 7) and can be passed by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import DEFAULTS
from starmart.operators import assortment as at
from starmart.operators import baskets as bk
from starmart.operators import behaviour as bh
from starmart.operators import buyers as by
from starmart.operators import customers as cu
from starmart.operators import dimensions as dm
from starmart.operators import duplicates as du
from starmart.operators import estimates as es
from starmart.operators import levels as lv
from starmart.operators import logistics as lo
from starmart.operators import mix as mx
from starmart.operators import models as ml
from starmart.operators import pricing as pc
from starmart.operators import products as pr
from starmart.operators import quality as qa
from starmart.operators import reports as rp
from starmart.operators import revenue as rv
from starmart.operators import sequences as sq
from starmart.operators import stock as st
from starmart.operators import trends as tr
from starmart.operators.physical import materialize
from starmart.plans import incremental, loads, publish, refresh
from starmart.sources import landed_csv, read_star, read_table


def customer_360(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of, **ranking) -> DataFrame:
    s = read_star(spark, folder)
    return cu.customer_360(s.sales, s.customers, s.products, as_of, **ranking)


def product_360(spark: SparkSession, folder: str, **ranking) -> DataFrame:
    s = read_star(spark, folder)
    return pr.product_360(s.sales, s.products, **ranking)


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return tr.monthly_trends(s.sales, s.products)


def monthly_trends_dense(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return tr.monthly_trends_dense(s.sales, s.products)


def logistics_by_country(spark: SparkSession, folder: str, sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    s = read_star(spark, folder)
    return lo.logistics_by_country(s.sales, s.customers, sla_days)


def order_fulfillment(spark: SparkSession, folder: str, sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    s = read_star(spark, folder)
    return lo.order_fulfillment(s.sales, s.customers, sla_days)


def sla_breach_countries(spark: SparkSession, folder: str, min_late_rate: float = 0.0) -> DataFrame:
    return lo.sla_breach_countries(logistics_by_country(spark, folder), min_late_rate)


def age_groups(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    return cu.customer_ages(read_table(spark, folder, "dim_customers"), as_of)


def rfm_scores(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    s = read_star(spark, folder)
    scored = cu.scored_customers(s.sales, s.customers, s.products, as_of)
    return scored.select("customer_key", "customer_name", "country", "birthdate", "recency_months",
                         "total_orders", "total_profit", "r_score", "f_score", "m_score")


def customer_personas(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    s = read_star(spark, folder)
    scored = cu.scored_customers(s.sales, s.customers, s.products, as_of)
    return scored.select("customer_key", "customer_name", "country", "birthdate", "r_score",
                         "f_score", "m_score", "rfm_code", "customer_persona")


def country_profit_share(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    s = read_star(spark, folder)
    metrics = cu.customer_metrics(s.sales, s.customers, s.products, as_of)
    return cu.country_profit_share(metrics).select(
        "customer_key", "customer_name", "country", "birthdate", "total_profit",
        "country_grand_total_profit", "profit_contribution_pct")


def product_status(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return pr.with_status(pr.product_metrics(s.sales, s.products)).select(
        "product_key", "category", "product_name", "requires_maintenance", "total_profit",
        "total_cost", "product_status")


def pareto_tiers(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return pr.product_curve(s.sales, s.products).select(
        "product_key", "category", "product_name", "requires_maintenance", "total_profit",
        "running_total_profit", "company_grand_profit", "pareto_tier")


def pareto_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rp.pareto_tier_summary(product_360(spark, folder))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return rp.category_performance(product_360(spark, folder))


def margin_roi_correlation(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rp.margin_roi_correlation(pr.product_metrics(s.sales, s.products))


def top_products_by_profit(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return rp.top_products_by_profit(product_360(spark, folder), k)


def persona_summary(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    return rp.persona_summary(customer_360(spark, folder, as_of))


def persona_country_matrix(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    return rp.persona_country_matrix(customer_360(spark, folder, as_of))


def top_customers_by_country(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of, k: int = 10) -> DataFrame:
    return rp.top_customers_by_country(customer_360(spark, folder, as_of), k)


def validate_star(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return qa.validate_star(s.sales, s.products, s.customers)


def star_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return qa.star_null_profile({"fact_sales": s.sales, "dim_products": s.products,
                                 "dim_customers": s.customers})


def fact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return qa.fact_duplicate_report(read_table(spark, folder, "fact_sales"))


def orphan_fact_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return loads.quarantine_orphans(spark, folder, root)


def country_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return qa.country_spelling_variants(read_table(spark, folder, "dim_customers"))


def quantity_anomalies_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return qa.quantity_anomalies_by_month(read_table(spark, folder, "fact_sales"))


def late_arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    return qa.late_arriving_lines(read_table(spark, folder, "fact_sales"))


def invalid_customer_dates(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    return qa.invalid_customer_dates(read_table(spark, folder, "dim_customers"), as_of)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return qa.unsold_products(s.sales, s.products)


def product_first_sale_lag(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return qa.product_first_sale_lag(s.sales, s.products)


def conform_product_dimension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return loads.conform_product_dimension(spark, folder, root)


def conform_customer_dimension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return loads.conform_customer_dimension(spark, folder, root)


def customer_360_conformed(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of, root: str | None = None) -> DataFrame:
    mart = cu.customer_360(read_table(spark, folder, "fact_sales"), loads.conform_customer_dimension(spark, folder, root),
                           loads.conform_product_dimension(spark, folder, root), as_of)
    return publish.published(mart, "customer_360_conformed", root)


def product_360_conformed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    mart = pr.product_360(read_table(spark, folder, "fact_sales"), loads.conform_product_dimension(spark, folder, root))
    return publish.published(mart, "product_360_conformed", root)


def customer_dimension_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return loads.merge_customer_feed(spark, folder, root)


def customer_dimension_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return loads.publish_customer_history(spark, folder, root)


def category_monthly_profit(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return tr.category_monthly_profit(s.sales, s.products)


def category_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return tr.category_yoy_growth(s.sales, s.products)


def rolling_12_month_profit(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return tr.rolling_12_month_profit(s.sales, s.products)


def daily_revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return tr.daily_revenue_moving_average(read_table(spark, folder, "fact_sales"))


def late_rate_by_country_month(spark: SparkSession, folder: str, sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    s = read_star(spark, folder)
    return lo.late_rate_by_country_month(s.sales, s.customers, sla_days)


def sla_threshold_sweep(spark: SparkSession, folder: str, targets=(3, 5, 7, 10, 14)) -> DataFrame:
    s = read_star(spark, folder)
    return lo.sla_threshold_sweep(s.sales, s.customers, tuple(targets))


def due_date_misses(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return lo.due_date_misses(s.sales, s.customers)


def unshipped_backlog(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    return lo.unshipped_backlog(read_table(spark, folder, "fact_sales"), as_of)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return bh.customer_cohort_retention(read_table(spark, folder, "fact_sales"))


def repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return bh.repeat_purchase_gaps(read_table(spark, folder, "fact_sales"))


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return bh.new_vs_returning_revenue(read_table(spark, folder, "fact_sales"))


def age_group_category_mix(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    s = read_star(spark, folder)
    return mx.age_group_category_mix(s.sales, s.customers, s.products, as_of)


def maintenance_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return mx.maintenance_revenue_share(s.sales, s.customers, s.products)


def price_realization(spark: SparkSession, folder: str) -> DataFrame:
    return mx.price_realization(read_table(spark, folder, "fact_sales"))


def ingest_landed_sales_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return loads.load_landed_csv(spark, folder, root)


def csv_file_load_report(spark: SparkSession, folder: str) -> DataFrame:
    return landed_csv.csv_file_load_report(read_table(spark, folder, "landed_sales_csv"))


def publish_bi_marts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return publish.publish_bi_marts(spark, folder, root)


def write_fact_by_order_month(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return publish.write_fact_by_order_month(spark, folder, root)


def backfill_order_month(spark: SparkSession, folder: str, month="2024-06-01",
                         root: str | None = None) -> DataFrame:
    return publish.backfill_order_month_job(spark, folder, month, root=root)


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return es.approx_distinct_buyers_by_month(read_table(spark, folder, "fact_sales"))


def approx_days_to_ship_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return es.approx_days_to_ship_quantiles(s.sales, s.customers)


def approx_top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return es.approx_top_products_by_units(read_table(spark, folder, "fact_sales"))


def sampled_category_profit(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    s = read_star(spark, folder)
    return es.sampled_category_profit(s.sales, s.products, seed=seed)


def frequent_product_pairs(spark: SparkSession, folder: str, min_support: float = 0.0005) -> DataFrame:
    return bk.frequent_product_pairs(read_table(spark, folder, "fact_sales"), min_support)


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    return bk.frequent_itemsets(read_table(spark, folder, "fact_sales"), min_support)


def association_rules(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    return bk.association_rules(read_table(spark, folder, "fact_sales"), min_support)


def copurchase_product_components(spark: SparkSession, folder: str, min_pair_orders: int = 3) -> DataFrame:
    return bk.copurchase_product_components(read_table(spark, folder, "fact_sales"), min_pair_orders)


def persona_transitions(spark: SparkSession, folder: str, before="2024-01-01", after="2025-01-01") -> DataFrame:
    s = read_star(spark, folder)
    return cu.persona_transitions(cu.persona_moves(s.sales, s.customers, s.products, before, after))


def persona_transitions_by_country(spark: SparkSession, folder: str, before="2024-01-01", after="2025-01-01") -> DataFrame:
    s = read_star(spark, folder)
    return cu.persona_transitions_by_country(cu.persona_moves(s.sales, s.customers, s.products, before, after),
                                             read_table(spark, folder, "country_aliases"))


def long_tail_companion_profit(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    products = dm.conform_product_dimension(s.products)
    return at.long_tail_companion_profit(s.sales, products, materialize(pr.product_360(s.sales, products)))


def profit_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return at.profit_change_drivers(s.sales, dm.conform_product_dimension(s.products))


def mart_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rv.mart_revenue_bridge(s.sales, s.products, s.customers)


def revenue_by_country_at_order(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rv.revenue_by_country_at_order(s.sales, s.customers, read_table(spark, folder, "customer_updates"))


def nightly_warehouse_refresh(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of, sla_days: int = DEFAULTS.sla_days,
                              root: str | None = None) -> DataFrame:
    return refresh.nightly_warehouse_refresh(spark, folder, root, as_of, sla_days)


def rfm_kmeans_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    s = read_star(spark, folder)
    return ml.rfm_kmeans_segments(s.sales, s.customers, s.products, k=k)


def customer_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return ml.customer_churn_model(s.sales, s.customers, s.products)


def customer_lifetime_value_model(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return ml.customer_lifetime_value_model(s.sales, s.customers, s.products)


def monthly_units_forecast(spark: SparkSession, folder: str, horizon: int = 6) -> DataFrame:
    s = read_star(spark, folder)
    return ml.monthly_units_forecast(s.sales, s.products, horizon)


def product_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ml.product_recommendations(read_table(spark, folder, "fact_sales"), k)


def logistics_by_normalized_country(spark: SparkSession, folder: str, sla_days: int = DEFAULTS.sla_days) -> DataFrame:
    s = read_star(spark, folder)
    return lo.logistics_by_normalized_country(s.sales, s.customers, sla_days)


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return mx.returns_by_product(read_table(spark, folder, "fact_sales"))


def incremental_mart_refresh(spark: SparkSession, folder: str, root: str | None = None, **how) -> DataFrame:
    return incremental.incremental_mart_refresh(spark, folder, root, **how)


def likely_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return du.likely_duplicate_customers(dm.conform_customer_dimension(read_table(spark, folder, "dim_customers")))


def approx_buyers_by_month_range(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Writes one sketch per month, and answers every range of months from them."""
    return by.buyers_by_month_range(loads.write_buyer_sketches(spark, folder, root))


def buyers_by_country_category_month(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return by.buyers_by_country_category_month(s.sales, dm.conform_customer_dimension(s.customers), dm.conform_product_dimension(s.products))


def time_to_second_purchase(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of) -> DataFrame:
    s = read_star(spark, folder)
    return bh.time_to_second_purchase(s.sales, dm.conform_customer_dimension(s.customers), as_of)


def next_product_sequences(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    return sq.next_product_sequences(read_table(spark, folder, "fact_sales"), min_share)


def product_sales_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    return lv.product_sales_level_changes(read_table(spark, folder, "fact_sales"))


def price_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return pc.price_sensitivity(read_table(spark, folder, "fact_sales"))


def anonymize_deleted_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return loads.anonymize_deleted_customers(spark, folder, root)


def top_tier_safety_stock(spark: SparkSession, folder: str, as_of=DEFAULTS.as_of, lead_days: int = 7) -> DataFrame:
    s = read_star(spark, folder)
    mart = pr.product_360(s.sales, dm.conform_product_dimension(s.products))
    return st.safety_stock(s.sales, mart.where(F.col("pareto_tier") == "Top Tier"), as_of, lead_days)
