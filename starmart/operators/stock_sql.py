"""Reference SQL (DuckDB dialect) for stock planning: adds up every stretch of seven days, those without orders included."""

from starmart.operators.dimensions_sql import PRODUCT_360_CONFORMED_SQL

TOP_TIER_SAFETY_STOCK_SQL = "WITH mart AS (" + PRODUCT_360_CONFORMED_SQL + """),
lines AS (
    SELECT DISTINCT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
    FROM fact_sales
),
demand AS (
    SELECT product_key, order_date, sum(quantity) AS units FROM lines
    WHERE order_date < DATE '2025-01-01' AND quantity > 0
      AND product_key IN (SELECT product_key FROM mart WHERE pareto_tier = 'Top Tier')
    GROUP BY product_key, order_date
),
whole AS (
    SELECT product_key, sum(units) AS units, min(order_date) AS first_day, DATE '2025-01-01' - min(order_date) AS days
    FROM demand GROUP BY product_key
),
calendar AS (
    SELECT product_key, CAST(unnest(generate_series(first_day, DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS last_day FROM whole
),
stretches AS (
    SELECT c.product_key, c.last_day, sum(d.units) AS units
    FROM calendar c JOIN demand d ON d.product_key = c.product_key AND d.order_date BETWEEN c.last_day - 6 AND c.last_day
    GROUP BY c.product_key, c.last_day
),
peaks AS (
    SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY units DESC, last_day) AS place FROM stretches
)
SELECT p.product_key, CAST(p.units AS BIGINT) AS peak_units, p.last_day AS peak_date,
       CAST(round(CAST(CAST(7 * w.units AS DOUBLE) / w.days AS DECIMAL(38, 10)), 6) AS DOUBLE) AS avg_units,
       CAST(greatest(p.units - (7 * w.units) // w.days, 0) AS BIGINT) AS safety_stock
FROM peaks p JOIN whole w USING (product_key) WHERE p.place = 1
"""
