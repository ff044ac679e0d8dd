SELECT month, CAST(rank AS INTEGER) AS rank, product_id, units, revenue FROM (
    SELECT month, product_id, units, revenue,
        row_number() OVER (PARTITION BY month ORDER BY units DESC, product_id) AS rank
    FROM (
        SELECT strftime(f.created_at_partition, '%Y-%m') AS month, p.product_id,
            CAST(sum(f.item_quantity) AS BIGINT) AS units,
            CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
        FROM fact_order_items f JOIN dim_products p ON p.product_key = f.product_key
        WHERE f.created_at_partition IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 5
