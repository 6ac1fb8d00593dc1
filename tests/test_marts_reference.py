"""The marts and their parts against reference SQL over the raw tables.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys (``odd``) when the data folder holds one.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from starmart.operators import (
    assortment_sql, baskets_sql, behaviour_sql, customers_sql, dimensions_sql, logistics_sql, mix_sql, products_sql, quality_sql,
    reports_sql, revenue_sql, trends_sql,
)
from starmart.plans import jobs

CASES = {
    "customer_360": (jobs.customer_360, customers_sql.CUSTOMER_360_SQL),
    "rfm_scores": (jobs.rfm_scores, customers_sql.RFM_SCORES_SQL),
    "customer_personas": (jobs.customer_personas, customers_sql.CUSTOMER_PERSONAS_SQL),
    "country_profit_share": (jobs.country_profit_share, customers_sql.COUNTRY_PROFIT_SHARE_SQL),
    "age_groups": (jobs.age_groups, customers_sql.AGE_GROUPS_SQL),
    "product_360": (jobs.product_360, products_sql.PRODUCT_360_SQL),
    "product_status": (jobs.product_status, products_sql.PRODUCT_STATUS_SQL),
    "pareto_tiers": (jobs.pareto_tiers, products_sql.PARETO_TIERS_SQL),
    "monthly_trends": (jobs.monthly_trends, trends_sql.MONTHLY_TRENDS_SQL),
    "monthly_trends_dense": (jobs.monthly_trends_dense, trends_sql.MONTHLY_TRENDS_DENSE_SQL),
    "order_fulfillment": (jobs.order_fulfillment, logistics_sql.ORDER_FULFILLMENT_SQL),
    "logistics_by_country": (jobs.logistics_by_country, logistics_sql.LOGISTICS_BY_COUNTRY_SQL),
    "sla_breach_countries": (jobs.sla_breach_countries, logistics_sql.SLA_BREACH_COUNTRIES_SQL),
    "logistics_by_normalized_country": (jobs.logistics_by_normalized_country,
                                        logistics_sql.LOGISTICS_BY_NORMALIZED_COUNTRY_SQL),
    "pareto_tier_summary": (jobs.pareto_tier_summary, products_sql.PARETO_TIER_SUMMARY_SQL),
    "category_performance": (jobs.category_performance, products_sql.CATEGORY_PERFORMANCE_SQL),
    "margin_roi_correlation": (jobs.margin_roi_correlation, products_sql.MARGIN_ROI_CORRELATION_SQL),
    "top_products_by_profit": (jobs.top_products_by_profit, reports_sql.TOP_PRODUCTS_BY_PROFIT_SQL),
    "persona_summary": (jobs.persona_summary, reports_sql.PERSONA_SUMMARY_SQL),
    "persona_country_matrix": (jobs.persona_country_matrix, reports_sql.PERSONA_COUNTRY_MATRIX_SQL),
    "top_customers_by_country": (jobs.top_customers_by_country, reports_sql.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    "validate_star": (jobs.validate_star, quality_sql.VALIDATE_STAR_SQL),
    "star_null_profile": (jobs.star_null_profile, quality_sql.STAR_NULL_PROFILE_SQL),
    "fact_duplicate_report": (jobs.fact_duplicate_report, quality_sql.FACT_DUPLICATE_REPORT_SQL),
    "orphan_fact_lines": (jobs.orphan_fact_lines, quality_sql.ORPHAN_FACT_LINES_SQL),
    "country_spelling_variants": (jobs.country_spelling_variants, quality_sql.COUNTRY_SPELLING_VARIANTS_SQL),
    "quantity_anomalies_by_month": (jobs.quantity_anomalies_by_month,
                                    quality_sql.QUANTITY_ANOMALIES_BY_MONTH_SQL),
    "late_arriving_lines": (jobs.late_arriving_lines, quality_sql.LATE_ARRIVING_LINES_SQL),
    "invalid_customer_dates": (jobs.invalid_customer_dates, quality_sql.INVALID_CUSTOMER_DATES_SQL),
    "unsold_products": (jobs.unsold_products, quality_sql.UNSOLD_PRODUCTS_SQL),
    "product_first_sale_lag": (jobs.product_first_sale_lag, quality_sql.PRODUCT_FIRST_SALE_LAG_SQL),
    "conform_product_dimension": (jobs.conform_product_dimension,
                                  dimensions_sql.CONFORM_PRODUCT_DIMENSION_SQL),
    "conform_customer_dimension": (jobs.conform_customer_dimension,
                                   dimensions_sql.CONFORM_CUSTOMER_DIMENSION_SQL),
    "customer_360_conformed": (jobs.customer_360_conformed, dimensions_sql.CUSTOMER_360_CONFORMED_SQL),
    "product_360_conformed": (jobs.product_360_conformed, dimensions_sql.PRODUCT_360_CONFORMED_SQL),
    "customer_dimension_upsert": (jobs.customer_dimension_upsert,
                                  dimensions_sql.CUSTOMER_DIMENSION_UPSERT_SQL),
    "customer_dimension_history": (jobs.customer_dimension_history,
                                   dimensions_sql.CUSTOMER_DIMENSION_HISTORY_SQL),
    "category_monthly_profit": (jobs.category_monthly_profit, trends_sql.CATEGORY_MONTHLY_PROFIT_SQL),
    "category_yoy_growth": (jobs.category_yoy_growth, trends_sql.CATEGORY_YOY_GROWTH_SQL),
    "rolling_12_month_profit": (jobs.rolling_12_month_profit, trends_sql.ROLLING_12_MONTH_PROFIT_SQL),
    "daily_revenue_moving_average": (jobs.daily_revenue_moving_average,
                                     trends_sql.DAILY_REVENUE_MOVING_AVERAGE_SQL),
    "late_rate_by_country_month": (jobs.late_rate_by_country_month,
                                   logistics_sql.LATE_RATE_BY_COUNTRY_MONTH_SQL),
    "sla_threshold_sweep": (jobs.sla_threshold_sweep, logistics_sql.SLA_THRESHOLD_SWEEP_SQL),
    "due_date_misses": (jobs.due_date_misses, logistics_sql.DUE_DATE_MISSES_SQL),
    "unshipped_backlog": (jobs.unshipped_backlog, logistics_sql.UNSHIPPED_BACKLOG_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, behaviour_sql.CUSTOMER_COHORT_RETENTION_SQL),
    "repeat_purchase_gaps": (jobs.repeat_purchase_gaps, behaviour_sql.REPEAT_PURCHASE_GAPS_SQL),
    "new_vs_returning_revenue": (jobs.new_vs_returning_revenue, behaviour_sql.NEW_VS_RETURNING_REVENUE_SQL),
    "age_group_category_mix": (jobs.age_group_category_mix, mix_sql.AGE_GROUP_CATEGORY_MIX_SQL),
    "maintenance_revenue_share": (jobs.maintenance_revenue_share, mix_sql.MAINTENANCE_REVENUE_SHARE_SQL),
    "price_realization": (jobs.price_realization, mix_sql.PRICE_REALIZATION_SQL),
    "returns_by_product": (jobs.returns_by_product, mix_sql.RETURNS_BY_PRODUCT_SQL),
    "frequent_product_pairs": (jobs.frequent_product_pairs, baskets_sql.FREQUENT_PRODUCT_PAIRS_SQL),
    "frequent_itemsets": (jobs.frequent_itemsets, baskets_sql.FREQUENT_ITEMSETS_SQL),
    "association_rules": (jobs.association_rules, baskets_sql.ASSOCIATION_RULES_SQL),
    "copurchase_product_components": (jobs.copurchase_product_components,
                                      baskets_sql.COPURCHASE_PRODUCT_COMPONENTS_SQL),
    "persona_transitions": (jobs.persona_transitions, customers_sql.PERSONA_TRANSITIONS_SQL),
    "persona_transitions_by_country": (jobs.persona_transitions_by_country, customers_sql.PERSONA_TRANSITIONS_BY_COUNTRY_SQL),
    "long_tail_companion_profit": (jobs.long_tail_companion_profit, assortment_sql.LONG_TAIL_COMPANION_PROFIT_SQL),
    "profit_change_drivers": (jobs.profit_change_drivers, assortment_sql.PROFIT_CHANGE_DRIVERS_SQL),
    "mart_revenue_bridge": (jobs.mart_revenue_bridge, revenue_sql.MART_REVENUE_BRIDGE_SQL),
    "revenue_by_country_at_order": (jobs.revenue_by_country_at_order, revenue_sql.REVENUE_BY_COUNTRY_AT_ORDER_SQL),
}


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference(spark, data_root, name):
    job, sql = CASES[name]
    for folder in _folders(data_root):
        assert_same_rows(job(spark, folder), folder, sql)

