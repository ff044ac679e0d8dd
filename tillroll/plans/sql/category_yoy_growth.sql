SELECT a.category, a.year, a.revenue, b.revenue AS previous_revenue,
    CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
         THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM (
    SELECT p.category, CAST(year(f.created_at_partition) AS INTEGER) AS year,
        CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
    FROM fact_order_items f JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.created_at_partition IS NOT NULL GROUP BY 1, 2) a
LEFT JOIN (
    SELECT p.category, CAST(year(f.created_at_partition) AS INTEGER) AS year,
        CAST(sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
    FROM fact_order_items f JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.created_at_partition IS NOT NULL GROUP BY 1, 2) b
  ON b.category IS NOT DISTINCT FROM a.category AND b.year = a.year - 1
