"""Reference SQL (DuckDB dialect) for the revenue reports, used to test the operators.

The bridge numbers every order line and joins the raw tables, and countries at
order time come from a correlated look-up per line.
"""

from starmart.operators.dimensions_sql import CONFORMED_CUSTOMERS_CTE

MART_REVENUE_BRIDGE_SQL = """
WITH lines AS (SELECT *, row_number() OVER () AS line, coalesce(sales_amount, 0) AS amount FROM fact_sales),
joined AS (
    SELECT 'customer_360' AS mart, line, amount FROM lines
    JOIN dim_customers USING (customer_key) JOIN dim_products USING (product_key)
    UNION ALL SELECT 'product_360', line, amount FROM lines JOIN dim_products USING (product_key)
    UNION ALL SELECT 'monthly_trends', line, amount FROM lines JOIN dim_products USING (product_key) WHERE order_date IS NOT NULL
    UNION ALL SELECT 'logistics_by_country', line, amount FROM lines JOIN dim_customers USING (customer_key) WHERE country IS NOT NULL
),
marts AS (SELECT unnest(['customer_360', 'product_360', 'monthly_trends', 'logistics_by_country']) AS mart),
per_line AS (
    SELECT m.mart, l.line, l.amount, count(j.line) AS n
    FROM marts m CROSS JOIN lines l LEFT JOIN joined j ON j.mart = m.mart AND j.line = l.line
    GROUP BY 1, 2, 3
),
booked AS (
    SELECT coalesce(sum(sales_amount), 0) AS booked FROM (
        SELECT DISTINCT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
        FROM fact_sales)
)
SELECT mart, CAST(any_value(booked) AS DECIMAL(38,2)) AS booked_revenue,
       CAST(sum(amount) - any_value(booked) AS DECIMAL(38,2)) AS copied_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE n = 0), 0) AS DECIMAL(38,2)) AS excluded_revenue,
       CAST(coalesce(sum(amount * (n - 1)) FILTER (WHERE n > 0), 0) AS DECIMAL(38,2)) AS repeated_revenue,
       CAST(sum(amount * n) AS DECIMAL(38,2)) AS mart_revenue
FROM per_line CROSS JOIN booked GROUP BY mart
"""

REVENUE_BY_COUNTRY_AT_ORDER_SQL = "WITH" + CONFORMED_CUSTOMERS_CTE + r""",
events AS (
    SELECT DISTINCT change_id, customer_key, changed_at,
           CASE WHEN lower(op) <> 'delete' THEN nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), '') END AS place
    FROM customer_updates
),
lines AS (SELECT row_number() OVER () AS line, customer_key, order_date, sales_amount FROM fact_sales WHERE order_date IS NOT NULL),
senses AS (
    SELECT line, customer_key, sales_amount, true AS at_order, CAST(order_date AS TIMESTAMP) AS moment FROM lines
    UNION ALL SELECT line, customer_key, sales_amount, false, TIMESTAMP '9999-01-01' FROM lines
),
latest AS (
    SELECT s.line, s.at_order, s.customer_key, s.sales_amount, e.change_id, e.place,
           row_number() OVER (PARTITION BY s.line, s.at_order ORDER BY e.changed_at DESC NULLS LAST, e.change_id DESC) AS rn
    FROM senses s LEFT JOIN events e ON e.customer_key = s.customer_key AND e.changed_at < s.moment
),
placed AS (
    SELECT at_order, sales_amount, CASE WHEN l.change_id IS NULL THEN c.country ELSE l.place END AS country
    FROM latest l LEFT JOIN conformed_customers c ON c.customer_key = l.customer_key WHERE rn = 1
)
SELECT country, count(*) FILTER (WHERE at_order) AS lines_at_order,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE at_order), 0) AS DECIMAL(38,2)) AS revenue_at_order,
       count(*) FILTER (WHERE NOT at_order) AS lines_now,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE NOT at_order), 0) AS DECIMAL(38,2)) AS revenue_now
FROM placed GROUP BY country
"""
