"""Reference SQL (DuckDB dialect) for reports on buyers, their second purchases, likely duplicates and price response."""

from starmart.operators.dimensions_sql import CONFORMED_CUSTOMERS_CTE, CONFORMED_PRODUCTS_CTE

BUYERS_BY_COUNTRY_CATEGORY_MONTH_SQL = "WITH" + CONFORMED_CUSTOMERS_CTE + "," + CONFORMED_PRODUCTS_CTE + """,
lines AS (
    SELECT c.country, p.category, CAST(date_trunc('month', s.order_date) AS DATE) AS month_start, s.customer_key, s.order_number
    FROM fact_sales s JOIN conformed_customers c USING (customer_key) JOIN conformed_products p USING (product_key)
    WHERE s.order_date IS NOT NULL
)
SELECT country, category, month_start, grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories,
       grouping(month_start) = 1 AS all_months, count(DISTINCT customer_key) AS buyers, count(DISTINCT order_number) AS orders
FROM lines GROUP BY CUBE (country, category, month_start)
"""

TIME_TO_SECOND_PURCHASE_SQL = "WITH" + CONFORMED_CUSTOMERS_CTE + """,
days AS (
    SELECT customer_key, order_date, row_number() OVER (PARTITION BY customer_key ORDER BY order_date) AS nth
    FROM (SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE order_date < DATE '2025-01-01')
),
followed AS (
    SELECT c.country, b.order_date IS NOT NULL AS back,
           date_diff('day', a.order_date, coalesce(b.order_date, DATE '2025-01-01')) AS days
    FROM days a LEFT JOIN days b ON a.customer_key = b.customer_key AND b.nth = 2
    JOIN conformed_customers c ON a.customer_key = c.customer_key WHERE a.nth = 1
),
steps AS (
    SELECT r.country, r.days, (SELECT count(*) FROM followed f WHERE f.country IS NOT DISTINCT FROM r.country AND f.days >= r.days) AS at_risk,
           count(*) AS returned
    FROM followed r WHERE r.back GROUP BY r.country, r.days
)
SELECT country, CAST(days AS INTEGER) AS days, at_risk, returned,
       round(product(1 - returned / at_risk) OVER (PARTITION BY country ORDER BY days), 6) AS not_returned_share
FROM steps
"""

LIKELY_DUPLICATE_CUSTOMERS_SQL = "WITH RECURSIVE" + CONFORMED_CUSTOMERS_CTE + """,
texts AS (
    SELECT customer_key, lower(first_name || ' ' || last_name || ' ' || strftime(birthdate, '%Y-%m-%d')) AS text
    FROM conformed_customers
),
alike AS (
    SELECT a.customer_key AS a, b.customer_key AS b FROM texts a JOIN texts b
    ON a.customer_key <> b.customer_key AND abs(length(a.text) - length(b.text)) <= 2 AND levenshtein(a.text, b.text) <= 2
),
reach(a, b) AS (SELECT a, a FROM alike UNION SELECT r.a, n.b FROM reach r JOIN alike n ON r.b = n.a),
grouped AS (SELECT a AS customer_key, min(b) AS group_key FROM reach GROUP BY a)
SELECT customer_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size FROM grouped
"""

PRICE_SENSITIVITY_SQL = """
WITH paid AS (
    SELECT product_key, quantity, CAST(round(CAST(sales_amount / quantity AS DECIMAL(38,10)), 2) AS DOUBLE) AS price
    FROM fact_sales WHERE sales_amount > 0 AND quantity > 0
),
fitted AS (
    SELECT product_key, count(*) AS lines, count(DISTINCT price) AS prices,
           regr_slope(ln(quantity), ln(price)) AS slope, regr_sxx(ln(quantity), ln(price)) AS sxx,
           regr_syy(ln(quantity), ln(price)) AS syy, regr_sxy(ln(quantity), ln(price)) AS sxy
    FROM paid WHERE price > 0 GROUP BY product_key
)
SELECT product_key, lines, prices, CASE WHEN prices > 1 THEN round(slope, 4) END AS elasticity,
       CASE WHEN prices > 1 AND lines > 2 THEN round(sqrt(greatest(syy - sxy * sxy / sxx, 0) / (lines - 2) / sxx), 4) END AS std_error
FROM fitted
"""
