SELECT u.traffic_source, CAST(year(f.created_at_partition) AS INTEGER) AS year,
    count(DISTINCT u.user_id) AS buyers, count(DISTINCT f.order_id) AS orders,
    CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
    CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DOUBLE) / count(DISTINCT u.user_id) AS revenue_per_buyer
FROM fact_order_items f JOIN dim_users u ON u.user_key = f.user_key
WHERE f.created_at_partition IS NOT NULL
GROUP BY u.traffic_source, year(f.created_at_partition)
