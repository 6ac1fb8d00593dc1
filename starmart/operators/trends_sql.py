"""Reference SQL (DuckDB dialect) for the monthly trend reports, used to test the operators."""

MONTHLY_PROFIT_SQL = """
WITH lines AS (
    SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month_start,
           s.sales_amount - p.cost * s.quantity AS profit
    FROM fact_sales s
    JOIN dim_products p ON s.product_key = p.product_key
    WHERE s.order_date IS NOT NULL
),
months AS (
    SELECT month_start, CAST(sum(profit) AS DECIMAL(38,2)) AS monthly_profit
    FROM lines
    GROUP BY month_start
)
"""

_GROWTH = """
SELECT month_start,
       CAST(year(month_start) AS INTEGER) AS sales_year,
       CAST(month(month_start) AS INTEGER) AS sales_month,
       monthly_profit,
       previous_month_profit,
       CAST(round(CAST((monthly_profit - previous_month_profit) * 100.0 / NULLIF(previous_month_profit, 0)
                       AS DECIMAL(38,10)), 2) AS DOUBLE) AS mom_growth_pct,
       same_month_last_year_profit,
       CAST(round(CAST((monthly_profit - same_month_last_year_profit) * 100.0
                       / NULLIF(same_month_last_year_profit, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS yoy_growth_pct
FROM lagged
"""

MONTHLY_TRENDS_SQL = MONTHLY_PROFIT_SQL + """,
lagged AS (
    SELECT month_start, monthly_profit,
           lag(monthly_profit, 1) OVER (ORDER BY month_start) AS previous_month_profit,
           lag(monthly_profit, 12) OVER (ORDER BY month_start) AS same_month_last_year_profit
    FROM months
)
""" + _GROWTH

MONTHLY_TRENDS_DENSE_SQL = MONTHLY_PROFIT_SQL + """,
calendar AS (
    SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
           AS month_start
    FROM months
),
filled AS (
    SELECT c.month_start,
           CASE WHEN m.month_start IS NULL THEN CAST(0 AS DECIMAL(38,2)) ELSE m.monthly_profit END
               AS monthly_profit
    FROM calendar c LEFT JOIN months m ON c.month_start = m.month_start
),
lagged AS (
    SELECT f.month_start, f.monthly_profit,
           p.monthly_profit AS previous_month_profit,
           y.monthly_profit AS same_month_last_year_profit
    FROM filled f
    LEFT JOIN filled p ON p.month_start = CAST(f.month_start - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN filled y ON y.month_start = CAST(f.month_start - INTERVAL 12 MONTH AS DATE)
)
""" + _GROWTH

CATEGORY_MONTHLY_PROFIT_SQL = """
SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month_start, p.category,
       CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(s.sales_amount - p.cost * s.quantity) AS DECIMAL(38,2)) AS profit
FROM fact_sales s JOIN dim_products p ON s.product_key = p.product_key
WHERE s.order_date IS NOT NULL
GROUP BY 1, 2
"""

CATEGORY_YOY_GROWTH_SQL = """
WITH yearly AS (
    SELECT p.category, CAST(year(s.order_date) AS INTEGER) AS sales_year,
           CAST(sum(s.sales_amount - p.cost * s.quantity) AS DECIMAL(38,2)) AS profit
    FROM fact_sales s JOIN dim_products p ON s.product_key = p.product_key
    WHERE s.order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT y.category, y.sales_year, y.profit, b.profit AS previous_year_profit,
       CAST(round(CAST((y.profit - b.profit) * 100.0 / NULLIF(b.profit, 0) AS DECIMAL(38,10)), 2) AS DOUBLE)
           AS yoy_growth_pct
FROM yearly y
LEFT JOIN yearly b ON y.category IS NOT DISTINCT FROM b.category AND b.sales_year = y.sales_year - 1
"""

ROLLING_12_MONTH_PROFIT_SQL = MONTHLY_PROFIT_SQL + """,
calendar AS (
    SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
           AS month_start
    FROM months
),
filled AS (
    SELECT c.month_start,
           CASE WHEN m.month_start IS NULL THEN CAST(0 AS DECIMAL(38,2)) ELSE m.monthly_profit END
               AS monthly_profit
    FROM calendar c LEFT JOIN months m ON c.month_start = m.month_start
),
windowed AS (
    SELECT f.month_start,
           CAST(count(*) AS INTEGER) AS months_in_window,
           CAST(sum(w.monthly_profit) AS DECIMAL(38,2)) AS rolling_profit
    FROM filled f JOIN filled w
      ON w.month_start BETWEEN CAST(f.month_start - INTERVAL 11 MONTH AS DATE) AND f.month_start
    GROUP BY f.month_start
)
SELECT month_start, months_in_window, rolling_profit,
       CAST(round(CAST(rolling_profit / months_in_window AS DECIMAL(38,10)), 2) AS DOUBLE) AS rolling_avg_profit
FROM windowed
"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = """
WITH daily AS (
    SELECT order_date, count(*) AS lines, coalesce(sum(sales_amount), 0) AS revenue
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
    FROM daily
),
filled AS (
    SELECT c.order_date, CAST(coalesce(d.lines, 0) AS BIGINT) AS lines,
           CAST(coalesce(d.revenue, 0) AS DECIMAL(38,2)) AS revenue
    FROM calendar c LEFT JOIN daily d ON c.order_date = d.order_date
)
SELECT f.order_date, any_value(f.lines) AS lines, any_value(f.revenue) AS revenue,
       CAST(count(*) AS INTEGER) AS days_in_window,
       CAST(round(CAST(sum(w.revenue) / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) AS revenue_ma7
FROM filled f JOIN filled w ON w.order_date BETWEEN f.order_date - 6 AND f.order_date
GROUP BY f.order_date
"""
