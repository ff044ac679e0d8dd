, baskets AS (
    SELECT DISTINCT f.order_id, p.product_id
    FROM fact_order_items f JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_id IS NOT NULL AND p.product_id IS NOT NULL
),
held AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id HAVING count(*) >= 3
)
SELECT product_a, product_b, together, a.orders AS orders_a, b.orders AS orders_b,
    CAST(together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
