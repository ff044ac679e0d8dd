SELECT p.department, p.category,
    CAST(sum(f.item_quantity) FILTER (WHERE lower(trim(f.status)) IN ('complete', 'returned')) AS BIGINT) AS delivered_units,
    CAST(coalesce(sum(f.item_quantity) FILTER (WHERE lower(trim(f.status)) = 'returned'), 0) AS BIGINT) AS returned_units,
    CAST(coalesce(sum(f.item_quantity) FILTER (WHERE lower(trim(f.status)) = 'returned'), 0) AS DOUBLE)
      / sum(f.item_quantity) FILTER (WHERE lower(trim(f.status)) IN ('complete', 'returned')) AS return_rate
FROM fact_order_items f JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.department, p.category
HAVING count(*) FILTER (WHERE lower(trim(f.status)) IN ('complete', 'returned')) > 0
