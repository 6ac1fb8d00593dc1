"""Reference SQL (DuckDB dialect) for the customer-mart reports, used to test the operators."""

from starmart.operators.customers_sql import CUSTOMER_MEASURES_SQL
from starmart.operators.products_sql import PRODUCT_MEASURES_SQL

PERSONA_SUMMARY_SQL = CUSTOMER_MEASURES_SQL + """
SELECT customer_persona,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(total_profit) AS DECIMAL(38,2)) AS total_profit,
       CAST(round(CAST(sum(total_profit) * 100.0 / NULLIF(any_value(all_profit), 0) AS DECIMAL(38,10)), 2)
            AS DOUBLE) AS profit_share_pct,
       CAST(round(CAST(sum(total_profit) / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_profit_per_customer
FROM (SELECT *, sum(total_profit) OVER () AS all_profit FROM c360)
GROUP BY customer_persona
"""

PERSONA_COUNTRY_MATRIX_SQL = CUSTOMER_MEASURES_SQL + """,
pairs AS (SELECT country, customer_persona, count(*) AS customers FROM c360 GROUP BY country, customer_persona)
SELECT country, customer_persona, CAST(customers AS BIGINT) AS customers,
       CAST(round(CAST(customers * 100.0 / sum(customers) OVER (PARTITION BY country) AS DECIMAL(38,10)), 2)
            AS DOUBLE) AS country_share_pct
FROM pairs
"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = CUSTOMER_MEASURES_SQL + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_profit DESC,
                                 customer_key NULLS FIRST, customer_name NULLS FIRST,
                                 birthdate NULLS FIRST) AS rnk
    FROM c360 WHERE total_profit IS NOT NULL
)
SELECT country, CAST(rnk AS INTEGER) AS rank, customer_key, customer_name, total_profit, total_orders
FROM ranked WHERE rnk <= 10
"""

TOP_PRODUCTS_BY_PROFIT_SQL = PRODUCT_MEASURES_SQL + """,
ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_profit DESC, product_key NULLS FIRST,
                                 category NULLS FIRST, product_name NULLS FIRST,
                                 requires_maintenance NULLS FIRST) AS rnk
    FROM p360 WHERE total_profit IS NOT NULL
)
SELECT CAST(rnk AS INTEGER) AS rank, product_key, product_name, category, total_profit, profit_contribution_pct
FROM ranked WHERE rnk <= 20
"""
