SELECT month, department, units, revenue,
    CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
         THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM (
    SELECT strftime(f.created_at_partition, '%Y-%m') AS month, p.department,
        CAST(sum(f.item_quantity) AS BIGINT) AS units,
        CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
    FROM fact_order_items f JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.created_at_partition IS NOT NULL
    GROUP BY 1, 2)
