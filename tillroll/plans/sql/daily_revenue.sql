SELECT created_at_partition AS day, count(DISTINCT order_id) AS orders, count(*) AS lines,
    CAST(sum(item_quantity) AS BIGINT) AS units,
    CAST(sum(CAST(total_sale_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
    CAST(sum(CAST(profit AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS profit
FROM fact_order_items WHERE created_at_partition IS NOT NULL
GROUP BY created_at_partition
