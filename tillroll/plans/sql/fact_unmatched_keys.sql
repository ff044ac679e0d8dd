SELECT dimension, count(*) AS lines,
    CAST(coalesce(sum(CAST(total_sale_price AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue
FROM (
    SELECT 'product' AS dimension, total_sale_price FROM fact_order_items WHERE product_key IS NULL
    UNION ALL SELECT 'user', total_sale_price FROM fact_order_items WHERE user_key IS NULL
    UNION ALL SELECT 'centre', total_sale_price FROM fact_order_items WHERE distribution_center_key IS NULL
    UNION ALL SELECT 'date', total_sale_price FROM fact_order_items WHERE created_at IS NULL
) GROUP BY dimension
