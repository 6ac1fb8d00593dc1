"""Reference SQL (DuckDB dialect) for the revenue-mix reports, used to test the operators."""

AGE_GROUP_CATEGORY_MIX_SQL = """
WITH lines AS (
    SELECT year(DATE '2025-01-01') - year(c.birthdate)
             - CASE WHEN c.birthdate + to_years(CAST(year(DATE '2025-01-01') - year(c.birthdate) AS INTEGER))
                         > DATE '2025-01-01' THEN 1 ELSE 0 END AS age,
           p.category, s.quantity, s.sales_amount, p.cost
    FROM fact_sales s
    JOIN dim_customers c ON s.customer_key = c.customer_key
    JOIN dim_products p ON s.product_key = p.product_key
)
SELECT CASE WHEN age < 20 THEN 'Under 20'
            WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39'
            WHEN age BETWEEN 40 AND 49 THEN '40-49'
            WHEN age BETWEEN 50 AND 59 THEN '50-59'
            WHEN age BETWEEN 60 AND 69 THEN '60-69'
            ELSE '70 and above' END AS age_group,
       category,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(sales_amount - cost * quantity) AS DECIMAL(38,2)) AS profit
FROM lines GROUP BY 1, 2
"""

MAINTENANCE_REVENUE_SHARE_SQL = r"""
WITH lines AS (
    SELECT c.country, s.sales_amount,
           coalesce(lower(regexp_replace(p.maintenance, '^\s+|\s+$', '', 'g')) = 'yes', false) AS upkeep
    FROM fact_sales s
    JOIN dim_customers c ON s.customer_key = c.customer_key
    JOIN dim_products p ON s.product_key = p.product_key
),
rolled AS (
    SELECT country, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue,
           CAST(coalesce(sum(sales_amount) FILTER (WHERE upkeep), 0) AS DECIMAL(38,2)) AS maintenance_revenue
    FROM lines GROUP BY country
)
SELECT *, CAST(round(CAST(maintenance_revenue * 100.0 / NULLIF(revenue, 0) AS DECIMAL(38,10)), 2) AS DOUBLE)
              AS maintenance_share_pct
FROM rolled
"""

PRICE_REALIZATION_SQL = """
WITH rolled AS (
    SELECT product_key, count(*) AS lines, sum(price * quantity) AS list_value, sum(sales_amount) AS realized_value,
           count(*) FILTER (WHERE sales_amount < price * quantity) AS discounted_lines,
           count(*) FILTER (WHERE sales_amount > price * quantity) AS overcharged_lines
    FROM fact_sales
    WHERE sales_amount IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
    GROUP BY product_key
)
SELECT product_key, CAST(lines AS BIGINT) AS lines, CAST(list_value AS DECIMAL(38,2)) AS list_value,
       CAST(realized_value AS DECIMAL(38,2)) AS realized_value,
       CAST(round(CAST(realized_value * 100.0 / NULLIF(list_value, 0) AS DECIMAL(38,10)), 2) AS DOUBLE)
           AS realization_pct,
       CAST(discounted_lines AS BIGINT) AS discounted_lines, CAST(overcharged_lines AS BIGINT) AS overcharged_lines
FROM rolled
"""

RETURNS_BY_PRODUCT_SQL = """
WITH rolled AS (
    SELECT product_key,
           count(*) FILTER (WHERE quantity < 0) AS return_lines,
           coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS returned_units,
           coalesce(-sum(sales_amount) FILTER (WHERE quantity < 0), 0) AS refunded_revenue,
           coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS units_sold
    FROM fact_sales GROUP BY product_key
)
SELECT product_key, CAST(return_lines AS BIGINT) AS return_lines, CAST(returned_units AS BIGINT) AS returned_units,
       CAST(refunded_revenue AS DECIMAL(38,2)) AS refunded_revenue, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(round(CAST(returned_units * 100.0 / NULLIF(units_sold, 0) AS DECIMAL(38,10)), 2) AS DOUBLE)
           AS return_rate_pct
FROM rolled WHERE return_lines > 0
"""
