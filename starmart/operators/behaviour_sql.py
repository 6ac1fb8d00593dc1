"""Reference SQL (DuckDB dialect) for the purchase-behaviour reports, used to test the operators."""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month_start
    FROM fact_sales WHERE order_date IS NOT NULL
),
cohorts AS (SELECT customer_key, min(month_start) AS cohort_month FROM active GROUP BY customer_key),
cells AS (
    SELECT c.cohort_month,
           CAST((year(a.month_start) - year(c.cohort_month)) * 12 + month(a.month_start) - month(c.cohort_month)
                AS INTEGER) AS months_since_first,
           count(*) AS active_customers
    FROM active a JOIN cohorts c USING (customer_key)
    GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cells.cohort_month, months_since_first, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_customers AS BIGINT) AS active_customers,
       CAST(round(CAST(active_customers / cohort_size AS DECIMAL(38,10)), 6) AS DOUBLE) AS retention_rate
FROM cells JOIN sizes USING (cohort_month)
"""

REPEAT_PURCHASE_GAPS_SQL = """
WITH days AS (SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE order_date IS NOT NULL),
gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM days
)
SELECT customer_key, CAST(count(*) AS BIGINT) AS purchase_days, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CAST(round(CAST(avg(gap) AS DECIMAL(38,10)), 6) AS DOUBLE) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_key
"""

NEW_VS_RETURNING_REVENUE_SQL = """
WITH lines AS (
    SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month_start, sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL
),
firsts AS (SELECT customer_key, min(month_start) AS first_month FROM lines GROUP BY customer_key)
SELECT l.month_start,
       CAST(count(DISTINCT l.customer_key) FILTER (WHERE l.month_start = f.first_month) AS BIGINT) AS new_customers,
       CAST(count(DISTINCT l.customer_key) FILTER (WHERE l.month_start > f.first_month) AS BIGINT)
           AS returning_customers,
       CAST(coalesce(sum(l.sales_amount) FILTER (WHERE l.month_start = f.first_month), 0) AS DECIMAL(38,2))
           AS new_revenue,
       CAST(coalesce(sum(l.sales_amount) FILTER (WHERE l.month_start > f.first_month), 0) AS DECIMAL(38,2))
           AS returning_revenue
FROM lines l JOIN firsts f USING (customer_key)
GROUP BY l.month_start
"""
