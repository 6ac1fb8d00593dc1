"""Reference SQL (DuckDB dialect) for the shipping reports, used to test the operators."""

ORDER_FULFILLMENT_SQL = """
WITH lines AS (
    SELECT s.order_number, c.country, s.shipping_date - s.order_date AS days, s.quantity
    FROM fact_sales s
    JOIN dim_customers c ON s.customer_key = c.customer_key
    WHERE c.country IS NOT NULL
)
SELECT CAST(order_number AS VARCHAR) AS order_number,
       CAST(country AS VARCHAR) AS country,
       CAST(max(days) AS INTEGER) AS days_to_ship,
       CAST(max(CASE WHEN days > 7 THEN 1 ELSE 0 END) AS INTEGER) AS is_late_order,
       CAST(sum(quantity) AS BIGINT) AS total_units_in_order
FROM lines
GROUP BY order_number, country
"""

COUNTRY_FULFILLMENT_CTE = """
WITH orders AS (
""" + ORDER_FULFILLMENT_SQL + """
),
countries AS (
    SELECT country,
           CAST(round(CAST(sum(days_to_ship) / NULLIF(count(days_to_ship), 0) AS DECIMAL(38,10)), 6) AS DOUBLE)
               AS avg_days_to_ship,
           CAST(sum(is_late_order) AS BIGINT) AS total_late_orders,
           CAST(round(CAST(sum(is_late_order) / count(*) AS DECIMAL(38,10)), 6) AS DOUBLE) AS late_shipment_rate,
           CAST(count(*) AS BIGINT) AS total_orders,
           CAST(sum(total_units_in_order) AS BIGINT) AS total_units_sold,
           CAST(round(CAST(sum(total_units_in_order) / count(*) AS DECIMAL(38,10)), 6) AS DOUBLE)
               AS avg_units_per_order
    FROM orders
    GROUP BY country
)
"""

LOGISTICS_BY_COUNTRY_SQL = COUNTRY_FULFILLMENT_CTE + "SELECT * FROM countries"

SLA_BREACH_COUNTRIES_SQL = COUNTRY_FULFILLMENT_CTE + """
SELECT country, late_shipment_rate, total_late_orders, total_orders,
       CAST(row_number() OVER (ORDER BY late_shipment_rate DESC, total_late_orders DESC,
                               country ASC NULLS FIRST) AS INTEGER) AS breach_rank
FROM countries
WHERE late_shipment_rate IS NOT NULL AND late_shipment_rate > 0
"""

LATE_RATE_BY_COUNTRY_MONTH_SQL = """
WITH lines AS (
    SELECT s.order_number, c.country, s.order_date, s.shipping_date - s.order_date AS days
    FROM fact_sales s JOIN dim_customers c ON s.customer_key = c.customer_key
    WHERE c.country IS NOT NULL
),
orders AS (
    SELECT order_number, country, max(days) AS days_to_ship,
           max(CASE WHEN days > 7 THEN 1 ELSE 0 END) AS is_late_order,
           CAST(date_trunc('month', min(order_date)) AS DATE) AS month_start
    FROM lines GROUP BY order_number, country
)
SELECT country, month_start, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(is_late_order) AS BIGINT) AS late_orders,
       CAST(round(CAST(sum(is_late_order) / count(*) AS DECIMAL(38,10)), 6) AS DOUBLE) AS late_rate,
       CAST(round(CAST(sum(days_to_ship) / NULLIF(count(days_to_ship), 0) AS DECIMAL(38,10)), 6) AS DOUBLE)
           AS avg_days_to_ship
FROM orders WHERE month_start IS NOT NULL
GROUP BY country, month_start
"""

SLA_THRESHOLD_SWEEP_SQL = """
WITH lines AS (
    SELECT s.order_number, c.country, s.shipping_date - s.order_date AS days
    FROM fact_sales s JOIN dim_customers c ON s.customer_key = c.customer_key
    WHERE c.country IS NOT NULL
),
targets AS (SELECT unnest([3, 5, 7, 10, 14]) AS sla_days),
orders AS (
    SELECT l.order_number, l.country, t.sla_days, max(CASE WHEN l.days > t.sla_days THEN 1 ELSE 0 END) AS late
    FROM lines l CROSS JOIN targets t
    GROUP BY l.order_number, l.country, t.sla_days
)
SELECT country, CAST(sla_days AS INTEGER) AS sla_days, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(late) AS BIGINT) AS total_late_orders,
       CAST(round(CAST(sum(late) / count(*) AS DECIMAL(38,10)), 6) AS DOUBLE) AS late_shipment_rate
FROM orders GROUP BY country, sla_days
"""

DUE_DATE_MISSES_SQL = """
SELECT c.country,
       CAST(count(*) AS BIGINT) AS shipped_lines,
       CAST(count(*) FILTER (WHERE s.shipping_date > s.due_date) AS BIGINT) AS missed_lines,
       CAST(round(CAST((count(*) FILTER (WHERE s.shipping_date > s.due_date)) / count(*) AS DECIMAL(38,10)), 6)
            AS DOUBLE) AS miss_rate,
       CAST(max(s.shipping_date - s.due_date) FILTER (WHERE s.shipping_date > s.due_date) AS INTEGER)
           AS max_days_past_due
FROM fact_sales s JOIN dim_customers c ON s.customer_key = c.customer_key
WHERE s.shipping_date IS NOT NULL AND s.due_date IS NOT NULL
GROUP BY c.country
"""

UNSHIPPED_BACKLOG_SQL = """
SELECT order_number, CAST(count(*) AS BIGINT) AS open_lines, CAST(sum(quantity) AS BIGINT) AS open_units,
       min(order_date) AS oldest_order_date, CAST(DATE '2025-01-01' - min(order_date) AS INTEGER) AS age_days
FROM fact_sales
WHERE shipping_date IS NULL AND order_date <= DATE '2025-01-01'
GROUP BY order_number
"""

LOGISTICS_BY_NORMALIZED_COUNTRY_SQL = r"""
WITH spellings AS (
    SELECT country, lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS form, count(*) AS n
    FROM dim_customers WHERE country IS NOT NULL GROUP BY country
),
chosen AS (
    SELECT form, country AS display
    FROM (SELECT *, row_number() OVER (PARTITION BY form ORDER BY n DESC, country) AS rn FROM spellings)
    WHERE rn = 1
),
mapped AS (
    SELECT d.customer_key, c.display AS country
    FROM dim_customers d JOIN spellings s ON d.country = s.country JOIN chosen c ON s.form = c.form
),
lines AS (
    SELECT f.order_number, m.country, f.shipping_date - f.order_date AS days, f.quantity
    FROM fact_sales f JOIN mapped m ON f.customer_key = m.customer_key
),
orders AS (
    SELECT order_number, country, max(days) AS days_to_ship,
           max(CASE WHEN days > 7 THEN 1 ELSE 0 END) AS is_late_order, sum(quantity) AS total_units_in_order
    FROM lines GROUP BY order_number, country
)
SELECT country,
       CAST(round(CAST(sum(days_to_ship) / NULLIF(count(days_to_ship), 0) AS DECIMAL(38,10)), 6) AS DOUBLE)
           AS avg_days_to_ship,
       CAST(sum(is_late_order) AS BIGINT) AS total_late_orders,
       CAST(round(CAST(sum(is_late_order) / count(*) AS DECIMAL(38,10)), 6) AS DOUBLE) AS late_shipment_rate,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(total_units_in_order) AS BIGINT) AS total_units_sold,
       CAST(round(CAST(sum(total_units_in_order) / count(*) AS DECIMAL(38,10)), 6) AS DOUBLE) AS avg_units_per_order
FROM orders GROUP BY country
"""
