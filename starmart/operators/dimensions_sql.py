r"""Reference SQL (DuckDB dialect) for conformed dimensions and the change feed.

Written with ``row_number`` windows per key, independently of the operators'
``min_by`` aggregates.
"""

from starmart.operators.customers_sql import CUSTOMER_MEASURES_TEMPLATE
from starmart.operators.products_sql import PRODUCT_MEASURES_TEMPLATE

CONFORMED_PRODUCTS_CTE = r"""
conformed_products AS (
    SELECT product_key, product_id, product_number,
           regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS product_name,
           category_id, category, subcategory,
           CASE WHEN lower(regexp_replace(maintenance, '^\s+|\s+$', '', 'g')) IN ('yes', 'y') THEN 'Yes'
                WHEN lower(regexp_replace(maintenance, '^\s+|\s+$', '', 'g')) IN ('no', 'n') THEN 'No'
           END AS maintenance,
           cost, product_line, start_date, CAST(versions AS BIGINT) AS versions
    FROM (
        SELECT *, count(*) OVER (PARTITION BY product_key) AS versions,
               row_number() OVER (PARTITION BY product_key
                                  ORDER BY start_date DESC NULLS LAST, cost DESC NULLS LAST,
                                           product_id DESC NULLS LAST, product_number NULLS FIRST,
                                           product_name NULLS FIRST, category_id NULLS FIRST,
                                           category NULLS FIRST, subcategory NULLS FIRST,
                                           maintenance NULLS FIRST, cost NULLS FIRST,
                                           product_line NULLS FIRST, start_date NULLS FIRST) AS rn
        FROM dim_products WHERE product_key IS NOT NULL)
    WHERE rn = 1
)"""

CONFORMED_CUSTOMERS_CTE = r"""
conformed_customers AS (
    SELECT customer_key, customer_id, customer_number,
           nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS first_name,
           nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS last_name,
           nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), '') AS country,
           nullif(regexp_replace(marital_status, '^\s+|\s+$', '', 'g'), '') AS marital_status,
           nullif(regexp_replace(gender, '^\s+|\s+$', '', 'g'), '') AS gender,
           birthdate, create_date, CAST(records AS BIGINT) AS records
    FROM (
        SELECT *, count(*) OVER (PARTITION BY customer_key) AS records,
               row_number() OVER (PARTITION BY customer_key
                                  ORDER BY create_date DESC NULLS LAST, customer_id DESC NULLS LAST,
                                           customer_number NULLS FIRST, first_name NULLS FIRST,
                                           last_name NULLS FIRST, country NULLS FIRST,
                                           marital_status NULLS FIRST, gender NULLS FIRST,
                                           birthdate NULLS FIRST, create_date NULLS FIRST) AS rn
        FROM dim_customers WHERE customer_key IS NOT NULL)
    WHERE rn = 1
)"""

CONFORM_PRODUCT_DIMENSION_SQL = "WITH" + CONFORMED_PRODUCTS_CTE + "\nSELECT * FROM conformed_products"

CONFORM_CUSTOMER_DIMENSION_SQL = "WITH" + CONFORMED_CUSTOMERS_CTE + "\nSELECT * FROM conformed_customers"

CUSTOMER_360_CONFORMED_SQL = CUSTOMER_MEASURES_TEMPLATE.format(
    prelude=CONFORMED_PRODUCTS_CTE.lstrip() + "," + CONFORMED_CUSTOMERS_CTE + ",\n",
    customers="conformed_customers", products="conformed_products") + "SELECT * FROM c360"

PRODUCT_360_CONFORMED_SQL = PRODUCT_MEASURES_TEMPLATE.format(
    prelude=CONFORMED_PRODUCTS_CTE.lstrip() + ",\n", products="conformed_products") + """
SELECT product_key, category, product_name, requires_maintenance, order_count, total_units_sold,
       total_revenue, total_cost, total_profit, average_selling_price, average_unit_cost,
       profit_margin_pct, roi_pct, profit_contribution_pct, cumulative_profit_pct, product_status,
       pareto_tier
FROM p360
"""

CHANGE_EVENTS_CTE = """
events AS (
    SELECT DISTINCT change_id, customer_key, lower(op) AS op, changed_at, ingested_at, first_name,
           last_name, country, marital_status, gender, birthdate
    FROM customer_updates
)"""

CUSTOMER_DIMENSION_UPSERT_SQL = "WITH" + CHANGE_EVENTS_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY changed_at DESC, change_id DESC) AS rn,
           min(CASE WHEN op = 'upsert' THEN changed_at END) OVER (PARTITION BY customer_key) AS first_upsert_at
    FROM events
),
winners AS (SELECT * FROM ranked WHERE rn = 1),
ids AS (
    SELECT customer_key, customer_id, customer_number, create_date
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_key
                                       ORDER BY create_date DESC NULLS LAST, customer_id ASC) AS rn
          FROM dim_customers WHERE customer_key IS NOT NULL)
    WHERE rn = 1
)
SELECT d.customer_key, d.customer_id, d.customer_number, d.first_name, d.last_name, d.country,
       d.marital_status, d.gender, d.birthdate, d.create_date, CAST(NULL AS BIGINT) AS last_change_id
FROM dim_customers d
WHERE d.customer_key IS NULL OR d.customer_key NOT IN (SELECT customer_key FROM winners)
UNION ALL
SELECT w.customer_key, i.customer_id, i.customer_number, w.first_name, w.last_name, w.country,
       w.marital_status, w.gender, w.birthdate,
       CASE WHEN i.customer_key IS NULL THEN CAST(w.first_upsert_at AS DATE) ELSE i.create_date END,
       w.change_id
FROM winners w LEFT JOIN ids i ON w.customer_key = i.customer_key
WHERE w.op = 'upsert'
"""

CUSTOMER_DIMENSION_HISTORY_SQL = "WITH" + CHANGE_EVENTS_CTE + """
SELECT change_id, customer_key, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_key ORDER BY changed_at, change_id) AS valid_to,
       (lead(changed_at) OVER (PARTITION BY customer_key ORDER BY changed_at, change_id) IS NULL
        AND op <> 'delete') AS is_current,
       op = 'delete' AS is_deleted,
       first_name, last_name, country, marital_status, gender, birthdate
FROM events
"""

ERASED_CTE = "WITH" + CHANGE_EVENTS_CTE + """,
erased AS (
    SELECT customer_key FROM events
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY changed_at DESC, change_id DESC) = 1 AND op = 'delete'
)"""

ANONYMIZE_DELETED_CUSTOMERS_SQL = ERASED_CTE + """
SELECT customer_key, customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date,
       false AS erased
FROM dim_customers WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM erased)
UNION ALL
SELECT customer_key, NULL, NULL, NULL, NULL, country, NULL, NULL, NULL, create_date, true
FROM dim_customers WHERE customer_key IN (SELECT customer_key FROM erased)
"""

ANONYMIZED_CHANGE_FEED_SQL = ERASED_CTE + """
SELECT change_id, customer_key, op, changed_at, ingested_at,
       CASE WHEN keep THEN first_name END AS first_name, CASE WHEN keep THEN last_name END AS last_name, country,
       CASE WHEN keep THEN marital_status END AS marital_status, CASE WHEN keep THEN gender END AS gender,
       CASE WHEN keep THEN birthdate END AS birthdate
FROM (SELECT *, customer_key NOT IN (SELECT customer_key FROM erased) AS keep FROM customer_updates)
"""
