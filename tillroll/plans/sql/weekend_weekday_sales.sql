SELECT CAST(c.year AS INTEGER) AS year, c.is_weekend, count(DISTINCT f.created_at) AS days,
    count(*) AS lines, CAST(sum(f.item_quantity) AS BIGINT) AS units,
    CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
    CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DOUBLE) / count(DISTINCT f.created_at) AS revenue_per_day
FROM fact_order_items f JOIN dim_date c ON c.date_key = f.created_at
GROUP BY c.year, c.is_weekend
