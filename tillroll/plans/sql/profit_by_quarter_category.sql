SELECT c.year_quarter, p.category, CAST(sum(f.item_quantity) AS BIGINT) AS units,
    CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
    CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2)))
         - sum(coalesce(CAST(f.total_cost AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS profit
FROM fact_order_items f
JOIN dim_products p ON p.product_key = f.product_key
JOIN dim_date c ON c.date_key = f.created_at
GROUP BY c.year_quarter, p.category
