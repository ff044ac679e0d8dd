SELECT d.distribution_center_id, d.name,
    CAST(year(strptime(CAST(f.shipped_at AS VARCHAR), '%Y%m%d')) AS INTEGER) AS year,
    count(*) AS lines, CAST(sum(f.item_quantity) AS BIGINT) AS units,
    CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM fact_order_items f
LEFT JOIN dim_distributions d ON d.distribution_center_key = f.distribution_center_key
WHERE f.shipped_at IS NOT NULL
GROUP BY 1, 2, 3
