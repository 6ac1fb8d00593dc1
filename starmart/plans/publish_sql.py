"""Reference SQL (DuckDB dialect) for the publishing jobs, used to test them."""

from starmart.operators.customers_sql import CUSTOMER_360_SQL
from starmart.operators.logistics_sql import LOGISTICS_BY_COUNTRY_SQL
from starmart.operators.products_sql import PRODUCT_360_SQL
from starmart.operators.trends_sql import MONTHLY_TRENDS_SQL

WRITE_FACT_BY_ORDER_MONTH_SQL = """
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM fact_sales
"""

BACKFILL_ORDER_MONTH_SQL = """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity,
       price, min(loaded_at) AS loaded_at
FROM fact_sales
WHERE order_date >= DATE '2024-06-01' AND order_date < DATE '2024-07-01'
GROUP BY ALL
"""

PUBLISH_BI_MARTS_SQL = (
    "SELECT 'customer_360' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (" + CUSTOMER_360_SQL + ")\n"
    "UNION ALL SELECT 'product_360', CAST(count(*) AS BIGINT) FROM (" + PRODUCT_360_SQL + ")\n"
    "UNION ALL SELECT 'monthly_trends', CAST(count(*) AS BIGINT) FROM (" + MONTHLY_TRENDS_SQL + ")\n"
    "UNION ALL SELECT 'logistics_by_country', CAST(count(*) AS BIGINT) FROM (" + LOGISTICS_BY_COUNTRY_SQL + ")\n"
)
