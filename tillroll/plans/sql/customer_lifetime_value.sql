SELECT u.user_id, count(DISTINCT f.order_id) AS orders, CAST(sum(f.item_quantity) AS BIGINT) AS units,
    CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
    CAST(sum(CAST(f.profit AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS profit,
    min(f.created_at_partition) AS first_order, max(f.created_at_partition) AS last_order
FROM fact_order_items f JOIN dim_users u ON u.user_key = f.user_key
GROUP BY u.user_id
