"""Reference SQL (DuckDB dialect) for the customer reports, used to test the operators.

Each statement reads the raw tables ``fact_sales``, ``dim_customers`` and
``dim_products`` with plain joins, ``NTILE`` and window sums, so it checks the
pre-aggregated joins and range-split orderings of the operators
independently. ``as_of`` is 2025-01-01. Ratios round a DOUBLE quotient
through ``DECIMAL(38,10)``, which recovers exact decimal ties at these
magnitudes.
"""

CUSTOMER_MEASURES_TEMPLATE = """
WITH {prelude}joined AS (
    SELECT c.customer_key,
           concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
           c.country, c.birthdate,
           s.order_number, s.order_date, s.quantity, s.sales_amount, p.cost
    FROM fact_sales s
    JOIN {customers} c ON s.customer_key = c.customer_key
    JOIN {products} p ON s.product_key = p.product_key
),
base AS (
    SELECT customer_key, customer_name, country, birthdate,
           count(DISTINCT order_number) AS total_orders,
           sum(quantity) AS total_items_bought,
           min(order_date) AS first_order,
           max(order_date) AS last_order,
           sum(sales_amount) AS total_revenue,
           sum(sales_amount - cost * quantity) AS total_profit
    FROM joined
    GROUP BY customer_key, customer_name, country, birthdate
),
measures AS (
    SELECT *,
           year(DATE '2025-01-01') - year(birthdate)
             - CASE WHEN birthdate + to_years(CAST(year(DATE '2025-01-01') - year(birthdate) AS INTEGER))
                         > DATE '2025-01-01' THEN 1 ELSE 0 END AS age,
           (year(DATE '2025-01-01') - year(last_order)) * 12
             + month(DATE '2025-01-01') - month(last_order) AS recency_months,
           (year(last_order) - year(first_order)) * 12
             + month(last_order) - month(first_order) AS lifespan_months
    FROM base
),
scored AS (
    SELECT *,
           CASE WHEN age < 20 THEN 'Under 20'
                WHEN age BETWEEN 20 AND 29 THEN '20-29'
                WHEN age BETWEEN 30 AND 39 THEN '30-39'
                WHEN age BETWEEN 40 AND 49 THEN '40-49'
                WHEN age BETWEEN 50 AND 59 THEN '50-59'
                WHEN age BETWEEN 60 AND 69 THEN '60-69'
                ELSE '70 and above' END AS age_group,
           ntile(5) OVER (ORDER BY recency_months DESC NULLS LAST, customer_key NULLS FIRST,
                          customer_name NULLS FIRST, country NULLS FIRST, birthdate NULLS FIRST) AS r_score,
           ntile(5) OVER (ORDER BY total_orders ASC NULLS FIRST, customer_key NULLS FIRST,
                          customer_name NULLS FIRST, country NULLS FIRST, birthdate NULLS FIRST) AS f_score,
           ntile(5) OVER (ORDER BY total_profit ASC NULLS FIRST, customer_key NULLS FIRST,
                          customer_name NULLS FIRST, country NULLS FIRST, birthdate NULLS FIRST) AS m_score
    FROM measures
),
personas AS (
    SELECT *,
           concat(r_score, f_score, m_score) AS rfm_code,
           CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
                WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
                WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk (Can''t Lose)'
                WHEN r_score <= 2 AND m_score >= 4 THEN 'Big Spenders at Risk'
                WHEN r_score = 3 AND f_score >= 3 THEN 'Potential Loyalists'
                ELSE 'Needs Attention' END AS customer_persona,
           sum(total_profit) OVER (PARTITION BY country) AS country_grand_total_profit
    FROM scored
),
c360 AS (
    SELECT CAST(customer_key AS BIGINT) AS customer_key,
           CAST(customer_name AS VARCHAR) AS customer_name,
           CAST(country AS VARCHAR) AS country,
           CAST(birthdate AS DATE) AS birthdate,
           CAST(age AS INTEGER) AS age,
           CAST(total_orders AS BIGINT) AS total_orders,
           CAST(total_items_bought AS BIGINT) AS total_items_bought,
           CAST(recency_months AS INTEGER) AS recency_months,
           CAST(lifespan_months AS INTEGER) AS lifespan_months,
           CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
           CAST(total_profit AS DECIMAL(38,2)) AS total_profit,
           CAST(round(CAST(total_revenue / NULLIF(total_orders, 0) AS DECIMAL(38,10)), 6) AS DOUBLE)
               AS avg_order_value,
           CASE WHEN lifespan_months = 0 THEN CAST(total_revenue AS DOUBLE)
                ELSE CAST(round(CAST(total_revenue / NULLIF(lifespan_months, 0) AS DECIMAL(38,10)), 6) AS DOUBLE)
           END AS avg_monthly_spend,
           CAST(age_group AS VARCHAR) AS age_group,
           CAST(r_score AS INTEGER) AS r_score,
           CAST(f_score AS INTEGER) AS f_score,
           CAST(m_score AS INTEGER) AS m_score,
           CAST(rfm_code AS VARCHAR) AS rfm_code,
           CAST(customer_persona AS VARCHAR) AS customer_persona,
           CAST(country_grand_total_profit AS DECIMAL(38,2)) AS country_grand_total_profit,
           CAST(round(CAST(total_profit * 100.0 / NULLIF(country_grand_total_profit, 0) AS DECIMAL(38,10)), 2)
                AS DOUBLE) AS profit_contribution_pct
    FROM personas
)
"""

CUSTOMER_MEASURES_SQL = CUSTOMER_MEASURES_TEMPLATE.format(
    prelude="", customers="dim_customers", products="dim_products")

CUSTOMER_360_SQL = CUSTOMER_MEASURES_SQL + "SELECT * FROM c360"

RFM_SCORES_SQL = CUSTOMER_MEASURES_SQL + """
SELECT customer_key, customer_name, country, birthdate, recency_months, total_orders, total_profit,
       r_score, f_score, m_score
FROM c360
"""

CUSTOMER_PERSONAS_SQL = CUSTOMER_MEASURES_SQL + """
SELECT customer_key, customer_name, country, birthdate, r_score, f_score, m_score, rfm_code,
       customer_persona
FROM c360
"""

COUNTRY_PROFIT_SHARE_SQL = CUSTOMER_MEASURES_SQL + """
SELECT customer_key, customer_name, country, birthdate, total_profit, country_grand_total_profit,
       profit_contribution_pct
FROM c360
"""

AGE_GROUPS_SQL = """
WITH ages AS (
    SELECT customer_key, birthdate,
           year(DATE '2025-01-01') - year(birthdate)
             - CASE WHEN birthdate + to_years(CAST(year(DATE '2025-01-01') - year(birthdate) AS INTEGER))
                         > DATE '2025-01-01' THEN 1 ELSE 0 END AS age
    FROM dim_customers
)
SELECT CAST(customer_key AS BIGINT) AS customer_key, birthdate, CAST(age AS INTEGER) AS age,
       CASE WHEN age < 20 THEN 'Under 20'
            WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39'
            WHEN age BETWEEN 40 AND 49 THEN '40-49'
            WHEN age BETWEEN 50 AND 59 THEN '50-59'
            WHEN age BETWEEN 60 AND 69 THEN '60-69'
            ELSE '70 and above' END AS age_group
FROM ages
"""


def _snapshot_sql(day: str) -> str:
    """The customer measures over lines ordered before ``day``, scored as of ``day``."""
    return (CUSTOMER_MEASURES_SQL
            .replace("DATE '2025-01-01'", f"DATE '{day}'")
            .replace("FROM fact_sales s", f"FROM (SELECT * FROM fact_sales WHERE order_date < DATE '{day}') s")
            + "SELECT customer_key, customer_name, country, birthdate, customer_persona FROM c360")


PERSONA_TRANSITIONS_SQL = f"""
SELECT a.customer_persona AS persona_before, b.customer_persona AS persona_after,
       CAST(count(*) AS BIGINT) AS customers
FROM ({_snapshot_sql('2025-01-01')}) b
LEFT JOIN ({_snapshot_sql('2024-01-01')}) a
  ON a.customer_key IS NOT DISTINCT FROM b.customer_key
 AND a.customer_name IS NOT DISTINCT FROM b.customer_name
 AND a.country IS NOT DISTINCT FROM b.country
 AND a.birthdate IS NOT DISTINCT FROM b.birthdate
GROUP BY 1, 2
"""

PERSONA_TRANSITIONS_BY_COUNTRY_SQL = rf"""
WITH named AS (
    SELECT lower(regexp_replace(alias, '^\s+|\s+$', '', 'g')) AS spelling, min(country) AS usual
    FROM country_aliases WHERE country IS NOT NULL GROUP BY 1
)
SELECT coalesce(n.usual, b.country) AS country, a.customer_persona AS persona_before, b.customer_persona AS persona_after,
       CAST(count(*) AS BIGINT) AS customers
FROM ({_snapshot_sql('2025-01-01')}) b
LEFT JOIN ({_snapshot_sql('2024-01-01')}) a
  ON a.customer_key IS NOT DISTINCT FROM b.customer_key
 AND a.customer_name IS NOT DISTINCT FROM b.customer_name
 AND a.country IS NOT DISTINCT FROM b.country
 AND a.birthdate IS NOT DISTINCT FROM b.birthdate
LEFT JOIN named n ON n.spelling = lower(regexp_replace(b.country, '^\s+|\s+$', '', 'g'))
GROUP BY 1, 2, 3
"""
