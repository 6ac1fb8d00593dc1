"""Reference SQL (DuckDB dialect) for the product reports, used to test the operators.

Each statement joins the raw ``fact_sales`` and ``dim_products`` and uses plain
window sums for company and running profit. Threshold labels compare the
exact ratio by cross-multiplying, as the reports define them.
"""

PRODUCT_MEASURES_TEMPLATE = """
WITH {prelude}joined AS (
    SELECT p.product_key, p.category, p.product_name, p.maintenance AS requires_maintenance,
           p.cost, s.order_number, s.quantity, s.sales_amount
    FROM fact_sales s
    JOIN {products} p ON s.product_key = p.product_key
),
base AS (
    SELECT product_key, category, product_name, requires_maintenance,
           count(DISTINCT order_number) AS order_count,
           sum(quantity) AS total_units_sold,
           sum(sales_amount) AS total_revenue,
           sum(cost * quantity) AS total_cost
    FROM joined
    GROUP BY product_key, category, product_name, requires_maintenance
),
curve AS (
    SELECT *,
           sum(total_profit) OVER () AS company_grand_profit,
           sum(total_profit) OVER (ORDER BY total_profit DESC NULLS LAST, product_key NULLS FIRST,
                                   category NULLS FIRST, product_name NULLS FIRST,
                                   requires_maintenance NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total_profit
    FROM (SELECT *, total_revenue - total_cost AS total_profit FROM base)
),
p360 AS (
    SELECT CAST(product_key AS BIGINT) AS product_key,
           CAST(category AS VARCHAR) AS category,
           CAST(product_name AS VARCHAR) AS product_name,
           CAST(requires_maintenance AS VARCHAR) AS requires_maintenance,
           CAST(order_count AS BIGINT) AS order_count,
           CAST(total_units_sold AS BIGINT) AS total_units_sold,
           CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
           CAST(total_cost AS DECIMAL(38,2)) AS total_cost,
           CAST(total_profit AS DECIMAL(38,2)) AS total_profit,
           CAST(round(CAST(total_revenue / NULLIF(total_units_sold, 0) AS DECIMAL(38,10)), 6) AS DOUBLE)
               AS average_selling_price,
           CAST(round(CAST(total_cost / NULLIF(total_units_sold, 0) AS DECIMAL(38,10)), 6) AS DOUBLE)
               AS average_unit_cost,
           CAST(round(CAST(total_profit * 100.0 / NULLIF(total_revenue, 0) AS DECIMAL(38,10)), 2) AS DOUBLE)
               AS profit_margin_pct,
           CAST(round(CAST(total_profit * 100.0 / NULLIF(total_cost, 0) AS DECIMAL(38,10)), 2) AS DOUBLE)
               AS roi_pct,
           CAST(round(CAST(total_profit * 100.0 / NULLIF(company_grand_profit, 0) AS DECIMAL(38,10)), 4)
                AS DOUBLE) AS profit_contribution_pct,
           CAST(round(CAST(running_total_profit * 100.0 / NULLIF(company_grand_profit, 0) AS DECIMAL(38,10)), 2)
                AS DOUBLE) AS cumulative_profit_pct,
           CASE WHEN total_profit < 0 THEN 'LOSS LEADER'
                WHEN (total_cost > 0 AND total_profit >= 0.8 * total_cost)
                  OR (total_cost < 0 AND total_profit <= 0.8 * total_cost) THEN 'Excellent Efficiency'
                WHEN (total_cost > 0 AND total_profit >= 0.5 * total_cost)
                  OR (total_cost < 0 AND total_profit <= 0.5 * total_cost) THEN 'High Efficiency'
                WHEN (total_cost > 0 AND total_profit >= 0.2 * total_cost)
                  OR (total_cost < 0 AND total_profit <= 0.2 * total_cost) THEN 'Moderate Efficiency'
                ELSE 'Low Efficiency' END AS product_status,
           CASE WHEN total_profit < 0 THEN 'Loss Leader'
                WHEN (company_grand_profit > 0 AND running_total_profit <= 0.80 * company_grand_profit)
                  OR (company_grand_profit < 0 AND running_total_profit >= 0.80 * company_grand_profit)
                     THEN 'Top Tier'
                WHEN (company_grand_profit > 0 AND running_total_profit <= 0.95 * company_grand_profit)
                  OR (company_grand_profit < 0 AND running_total_profit >= 0.95 * company_grand_profit)
                     THEN 'Mid Tier'
                ELSE 'Long Tail' END AS pareto_tier,
           CAST(running_total_profit AS DECIMAL(38,2)) AS running_total_profit,
           CAST(company_grand_profit AS DECIMAL(38,2)) AS company_grand_profit,
           total_profit / NULLIF(total_revenue, 0) AS raw_margin,
           total_profit / NULLIF(total_cost, 0) AS raw_roi
    FROM curve
)
"""

PRODUCT_MEASURES_SQL = PRODUCT_MEASURES_TEMPLATE.format(prelude="", products="dim_products")

PRODUCT_360_SQL = PRODUCT_MEASURES_SQL + """
SELECT product_key, category, product_name, requires_maintenance, order_count, total_units_sold,
       total_revenue, total_cost, total_profit, average_selling_price, average_unit_cost,
       profit_margin_pct, roi_pct, profit_contribution_pct, cumulative_profit_pct, product_status,
       pareto_tier
FROM p360
"""

PRODUCT_STATUS_SQL = PRODUCT_MEASURES_SQL + """
SELECT product_key, category, product_name, requires_maintenance, total_profit, total_cost, product_status
FROM p360
"""

PARETO_TIERS_SQL = PRODUCT_MEASURES_SQL + """
SELECT product_key, category, product_name, requires_maintenance, total_profit, running_total_profit,
       company_grand_profit, pareto_tier
FROM p360
"""

PARETO_TIER_SUMMARY_SQL = PRODUCT_MEASURES_SQL + """
SELECT CAST(pareto_tier AS VARCHAR) AS pareto_tier,
       CAST(count(*) AS BIGINT) AS products,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(total_profit) AS DECIMAL(38,2)) AS total_profit,
       CAST(round(CAST(sum(total_profit) * 100.0 / NULLIF(any_value(all_profit), 0) AS DECIMAL(38,10)), 2)
            AS DOUBLE) AS profit_share_pct
FROM (SELECT *, sum(total_profit) OVER () AS all_profit FROM p360)
GROUP BY pareto_tier
"""

CATEGORY_PERFORMANCE_SQL = PRODUCT_MEASURES_SQL + """
SELECT CAST(category AS VARCHAR) AS category,
       CAST(count(*) AS BIGINT) AS products,
       CAST(sum(total_units_sold) AS BIGINT) AS total_units_sold,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(total_cost) AS DECIMAL(38,2)) AS total_cost,
       CAST(sum(total_profit) AS DECIMAL(38,2)) AS total_profit,
       CAST(round(CAST(sum(total_profit) * 100.0 / NULLIF(sum(total_revenue), 0) AS DECIMAL(38,10)), 2)
            AS DOUBLE) AS margin_pct,
       CAST(round(CAST(sum(total_units_sold) * 100.0 / NULLIF(any_value(all_units), 0) AS DECIMAL(38,10)), 2)
            AS DOUBLE) AS units_share_pct
FROM (SELECT *, sum(total_units_sold) OVER () AS all_units FROM p360)
GROUP BY category
"""

MARGIN_ROI_CORRELATION_SQL = PRODUCT_MEASURES_SQL + """
SELECT CAST(count(*) AS BIGINT) AS products,
       CAST(CASE WHEN count(*) < 2 OR var_samp(raw_margin) = 0 OR var_samp(raw_roi) = 0 THEN NULL
                 ELSE corr(raw_margin, raw_roi) END AS DOUBLE) AS correlation
FROM p360
WHERE raw_margin IS NOT NULL AND raw_roi IS NOT NULL
"""
