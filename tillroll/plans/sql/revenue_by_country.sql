SELECT u.country, u.state, count(DISTINCT u.user_id) AS buyers, count(DISTINCT f.order_id) AS orders,
    CAST(sum(f.item_quantity) AS BIGINT) AS units,
    CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM fact_order_items f JOIN dim_users u ON u.user_key = f.user_key
GROUP BY u.country, u.state
