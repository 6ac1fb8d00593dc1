"""Reference SQL (DuckDB dialect) for the basket reports, used to test the operators.

Subsets are enumerated per basket with a recursive CTE and counted directly,
independently of the FP-growth mining the operators use.
"""

BASKET_SUBSETS_TEMPLATE = """
WITH RECURSIVE items AS (SELECT DISTINCT order_number, product_key FROM fact_sales),
n AS (SELECT count(DISTINCT order_number) AS n FROM items),
threshold AS (SELECT greatest(2, ceil({min_support} * n)) AS t FROM n),
subsets(order_number, items, last_item) AS (
    SELECT order_number, [product_key], product_key FROM items
    UNION ALL
    SELECT s.order_number, list_append(s.items, i.product_key), i.product_key
    FROM subsets s JOIN items i ON i.order_number = s.order_number AND i.product_key > s.last_item
    WHERE len(s.items) < {max_size}
),
sets AS (
    SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(count(*) AS BIGINT) AS orders
    FROM subsets GROUP BY items
    HAVING count(*) >= (SELECT t FROM threshold)
)
"""

FREQUENT_ITEMSETS_SQL = BASKET_SUBSETS_TEMPLATE.format(min_support="0.001", max_size=64) + """
SELECT items, size, orders,
       CAST(round(CAST(orders / (SELECT n FROM n) AS DECIMAL(38,10)), 6) AS DOUBLE) AS support
FROM sets
"""

ASSOCIATION_RULES_SQL = BASKET_SUBSETS_TEMPLATE.format(min_support="0.001", max_size=64) + """,
candidates AS (
    SELECT s.items, s.orders, y.consequent, list_filter(s.items, lambda x: x <> y.consequent) AS antecedent
    FROM sets s, unnest(s.items) AS y(consequent)
    WHERE s.size >= 2
)
SELECT c.antecedent, c.consequent,
       CAST(round(CAST(c.orders / (SELECT n FROM n) AS DECIMAL(38,10)), 6) AS DOUBLE) AS support,
       CAST(round(CAST(c.orders / a.orders AS DECIMAL(38,10)), 6) AS DOUBLE) AS confidence,
       CAST(round(CAST(c.orders * (SELECT n FROM n) / (a.orders * y.orders) AS DECIMAL(38,10)), 6) AS DOUBLE) AS lift
FROM candidates c
JOIN sets a ON a.items = c.antecedent
JOIN sets y ON y.items = [c.consequent]
WHERE c.orders * 10 >= a.orders
"""

FREQUENT_PRODUCT_PAIRS_SQL = """
WITH items AS (SELECT DISTINCT order_number, product_key FROM fact_sales),
n AS (SELECT count(DISTINCT order_number) AS n FROM items),
singles AS (SELECT product_key, count(*) AS orders FROM items GROUP BY product_key),
pairs AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders
    FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_key < b.product_key
    GROUP BY 1, 2
    HAVING count(*) >= greatest(2, ceil(0.0005 * (SELECT n FROM n)))
)
SELECT p.product_a, p.product_b, CAST(p.pair_orders AS BIGINT) AS pair_orders,
       CAST(round(CAST(p.pair_orders / (SELECT n FROM n) AS DECIMAL(38,10)), 6) AS DOUBLE) AS support,
       CAST(round(CAST(p.pair_orders / sa.orders AS DECIMAL(38,10)), 6) AS DOUBLE) AS confidence_a_to_b,
       CAST(round(CAST(p.pair_orders / sb.orders AS DECIMAL(38,10)), 6) AS DOUBLE) AS confidence_b_to_a,
       CAST(round(CAST(p.pair_orders * (SELECT n FROM n) / (sa.orders * sb.orders) AS DECIMAL(38,10)), 6)
            AS DOUBLE) AS lift
FROM pairs p JOIN singles sa ON sa.product_key = p.product_a JOIN singles sb ON sb.product_key = p.product_b
"""

COPURCHASE_PRODUCT_COMPONENTS_SQL = """
WITH RECURSIVE items AS (SELECT DISTINCT order_number, product_key FROM fact_sales),
links AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b
    FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_key < b.product_key
    GROUP BY 1, 2 HAVING count(*) >= 3
),
edges AS (
    SELECT product_a AS src, product_b AS dst FROM links
    UNION ALL SELECT product_b, product_a FROM links
),
reach(node, label) AS (
    SELECT DISTINCT src, src FROM edges
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node
),
components AS (SELECT node, min(label) AS component_id FROM reach GROUP BY node),
sizes AS (SELECT component_id, count(*) AS component_size FROM components GROUP BY component_id),
degrees AS (SELECT src AS node, count(*) AS degree FROM edges GROUP BY src)
SELECT c.node AS product_key, c.component_id, CAST(s.component_size AS BIGINT) AS component_size,
       CAST(d.degree AS BIGINT) AS degree
FROM components c JOIN sizes s USING (component_id) JOIN degrees d USING (node)
"""
