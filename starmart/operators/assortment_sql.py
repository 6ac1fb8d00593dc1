"""Reference SQL (DuckDB dialect) for the assortment reports, used to test the operators."""

from starmart.operators.dimensions_sql import CONFORMED_PRODUCTS_CTE, PRODUCT_360_CONFORMED_SQL

LONG_TAIL_COMPANION_PROFIT_SQL = f"""
WITH tiers AS ({PRODUCT_360_CONFORMED_SQL}),{CONFORMED_PRODUCTS_CTE},
lines AS (
    SELECT s.order_number, s.product_key, t.total_profit, t.pareto_tier = 'Long Tail' AS tail,
           coalesce(s.sales_amount - p.cost * s.quantity, 0) AS profit
    FROM fact_sales s JOIN tiers t USING (product_key) JOIN conformed_products p USING (product_key)
),
held AS (SELECT DISTINCT order_number, product_key, total_profit FROM lines WHERE tail)
SELECT h.product_key, CAST(h.total_profit AS DECIMAL(38,2)) AS total_profit,
       count(DISTINCT h.order_number) AS orders,
       count(DISTINCT h.order_number) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM lines o WHERE o.order_number = h.order_number AND NOT o.tail)) AS tail_only_orders,
       CAST(coalesce(sum(l.profit), 0) AS DECIMAL(38,2)) AS companion_profit
FROM held h LEFT JOIN lines l ON l.order_number = h.order_number AND NOT l.tail
GROUP BY 1, 2
"""

PROFIT_CHANGE_DRIVERS_SQL = "WITH" + CONFORMED_PRODUCTS_CTE + """,
yearly AS (
    SELECT p.category, s.product_key, year(s.order_date) AS y, sum(s.quantity) AS u, sum(s.sales_amount - p.cost * s.quantity) AS p
    FROM fact_sales s JOIN conformed_products p USING (product_key)
    WHERE s.order_date IS NOT NULL AND s.sales_amount IS NOT NULL AND s.quantity IS NOT NULL AND p.cost IS NOT NULL
    GROUP BY ALL
),
years AS (
    SELECT a.category, a.y FROM (SELECT DISTINCT category, y FROM yearly) a
    JOIN (SELECT DISTINCT category, y FROM yearly) b ON a.category IS NOT DISTINCT FROM b.category AND a.y = b.y + 1
),
products AS (SELECT DISTINCT category, product_key FROM yearly),
both_years AS (
    SELECT k.category, k.y, a.u, a.p, b.u AS u0, b.p AS p0, coalesce(a.u > 0 AND b.u > 0, false) AS stayed
    FROM years k JOIN products x ON x.category IS NOT DISTINCT FROM k.category
    LEFT JOIN yearly a ON a.product_key = x.product_key AND a.y = k.y
    LEFT JOIN yearly b ON b.product_key = x.product_key AND b.y = k.y - 1
)
SELECT category, CAST(y AS INTEGER) AS sales_year, CAST(sum(p) AS DECIMAL(38,2)) AS profit, CAST(sum(p0) AS DECIMAL(38,2)) AS previous_profit,
       round(coalesce(sum(CAST((u - u0) AS DOUBLE) * p0 / u0) FILTER (WHERE stayed), 0), 6) AS volume_effect,
       round(coalesce(sum(p - CAST(u AS DOUBLE) * p0 / u0) FILTER (WHERE stayed), 0), 6) AS unit_profit_effect,
       CAST(coalesce(sum(coalesce(p, 0) - coalesce(p0, 0)) FILTER (WHERE NOT stayed), 0) AS DOUBLE) AS assortment_effect
FROM both_years GROUP BY 1, 2
"""
