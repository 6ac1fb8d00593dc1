"""Reference SQL (DuckDB dialect) for the data-quality reports, used to test the operators."""

VALIDATE_STAR_SQL = """
WITH pk AS (SELECT product_key, count(*) AS n FROM dim_products GROUP BY product_key),
     ck AS (SELECT customer_key, count(*) AS n FROM dim_customers GROUP BY customer_key),
     rules AS (
    SELECT 1 AS ord, 'product_key_duplicate' AS rule,
           (SELECT coalesce(sum(n), 0) FROM pk WHERE product_key IS NOT NULL AND n > 1) AS violations
    UNION ALL SELECT 2, 'customer_key_duplicate',
           (SELECT coalesce(sum(n), 0) FROM ck WHERE customer_key IS NOT NULL AND n > 1)
    UNION ALL SELECT 3, 'product_key_null', (SELECT count(*) FROM dim_products WHERE product_key IS NULL)
    UNION ALL SELECT 4, 'customer_key_null', (SELECT count(*) FROM dim_customers WHERE customer_key IS NULL)
    UNION ALL SELECT 5, 'fact_product_orphan',
           (SELECT count(*) FROM fact_sales s
            WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = s.product_key))
    UNION ALL SELECT 6, 'fact_customer_orphan',
           (SELECT count(*) FROM fact_sales s
            WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = s.customer_key))
    UNION ALL SELECT 7, 'ship_before_order',
           (SELECT count(*) FROM fact_sales WHERE shipping_date < order_date)
    UNION ALL SELECT 8, 'quantity_not_positive', (SELECT count(*) FROM fact_sales WHERE quantity <= 0)
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM rules
"""

FACT_DUPLICATE_REPORT_SQL = """
WITH rows10 AS (
    SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
           sales_amount, quantity, price, loaded_at, count(*) AS copies
    FROM fact_sales
    GROUP BY ALL
),
rows9 AS (
    SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
           sales_amount, quantity, price, count(*) AS loads
    FROM rows10
    GROUP BY ALL
)
SELECT CAST((SELECT count(*) FROM fact_sales) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM rows10) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM rows10) AS BIGINT) AS exact_duplicate_rows,
       CAST((SELECT count(*) FROM rows10 WHERE copies > 1) AS BIGINT) AS duplicated_groups,
       CAST((SELECT count(*) FROM rows9) AS BIGINT) AS business_groups,
       CAST((SELECT count(*) FROM rows9 WHERE loads >= 2) AS BIGINT) AS resent_groups,
       CAST((SELECT count(*) FROM rows10) - (SELECT count(*) FROM rows9) AS BIGINT) AS resent_extra_rows
"""

ORPHAN_FACT_LINES_SQL = """
SELECT s.*,
       NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = s.product_key) AS missing_product,
       NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = s.customer_key) AS missing_customer
FROM fact_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = s.product_key)
   OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = s.customer_key)
"""

COUNTRY_SPELLING_VARIANTS_SQL = """
WITH raw AS (
    SELECT country, lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS normalized_country,
           count(*) AS customers
    FROM dim_customers WHERE country IS NOT NULL GROUP BY country
),
counted AS (SELECT *, count(*) OVER (PARTITION BY normalized_country) AS spellings FROM raw)
SELECT country, normalized_country, CAST(customers AS BIGINT) AS customers, CAST(spellings AS BIGINT) AS spellings
FROM counted WHERE spellings >= 2
"""

QUANTITY_ANOMALIES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative_lines,
       CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) AS zero_lines,
       CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_lines,
       CAST(count(*) FILTER (WHERE quantity >= 50) AS BIGINT) AS bulk_lines,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units
FROM fact_sales
GROUP BY 1
"""

LATE_ARRIVING_LINES_SQL = """
WITH lines AS (
    SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
           CAST(floor(epoch(loaded_at - CAST(order_date AS TIMESTAMP)) / 86400) AS BIGINT) AS lateness_days
    FROM fact_sales WHERE order_date IS NOT NULL
)
SELECT load_month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE lateness_days > 30) AS BIGINT) AS late_lines,
       CAST(max(lateness_days) AS INTEGER) AS max_lateness_days,
       CAST(round(CAST((count(*) FILTER (WHERE lateness_days > 30)) * 100.0 / count(*) AS DECIMAL(38,10)), 4)
            AS DOUBLE) AS late_pct
FROM lines GROUP BY load_month
"""

INVALID_CUSTOMER_DATES_SQL = """
SELECT customer_key, birthdate, create_date,
       birthdate > DATE '2025-01-01' AS birth_after_as_of,
       coalesce(birthdate > create_date, false) AS birth_after_create
FROM dim_customers
WHERE birthdate IS NOT NULL
  AND (birthdate > DATE '2025-01-01' OR coalesce(birthdate > create_date, false))
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_key, CAST(count(*) AS BIGINT) AS versions, max(start_date) AS latest_start_date
FROM dim_products p
WHERE product_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_sales s WHERE s.product_key = p.product_key)
GROUP BY product_key
"""

PRODUCT_FIRST_SALE_LAG_SQL = """
WITH catalog AS (
    SELECT product_key, min(start_date) AS start_date FROM dim_products
    WHERE product_key IS NOT NULL GROUP BY product_key
),
first_sale AS (
    SELECT product_key, min(order_date) AS first_sale_date FROM fact_sales
    WHERE order_date IS NOT NULL GROUP BY product_key
)
SELECT c.product_key, c.start_date, f.first_sale_date,
       CAST(f.first_sale_date - c.start_date AS INTEGER) AS days_to_first_sale
FROM catalog c LEFT JOIN first_sale f ON c.product_key = f.product_key
"""

STAR_NULL_PROFILE_SQL = """
WITH fs AS (SELECT COLUMNS(*)::VARCHAR FROM fact_sales),
     dp AS (SELECT COLUMNS(*)::VARCHAR FROM dim_products),
     dc AS (SELECT COLUMNS(*)::VARCHAR FROM dim_customers),
cells AS (
    SELECT 'fact_sales' AS table_name, column_name, count(*) AS rows, count(*) - count(value) AS null_count
    FROM fs UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
    UNION ALL
    SELECT 'dim_products', column_name, count(*), count(*) - count(value)
    FROM dp UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
    UNION ALL
    SELECT 'dim_customers', column_name, count(*), count(*) - count(value)
    FROM dc UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
SELECT table_name, column_name, CAST(rows AS BIGINT) AS rows, CAST(null_count AS BIGINT) AS null_count,
       CAST(round(CAST(null_count * 100.0 / NULLIF(rows, 0) AS DECIMAL(38,10)), 4) AS DOUBLE) AS null_pct
FROM cells
"""
