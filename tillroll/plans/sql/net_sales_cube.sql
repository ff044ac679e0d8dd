, sales AS (
    SELECT strftime(f.created_at_partition, '%Y') AS year, strftime(f.created_at_partition, '%Y-%m') AS month,
        p.department, p.category, f.order_id, u.user_id, f.item_quantity,
        lower(trim(f.status)) AS status, CAST(f.total_sale_price AS DECIMAL(18,2)) AS price
    FROM fact_order_items f
    LEFT JOIN dim_products p USING (product_key) LEFT JOIN dim_users u USING (user_key)
    WHERE f.created_at_partition IS NOT NULL
),
summed AS (
    SELECT
        CASE WHEN grouping(year) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'year' ELSE 'month' END AS time_level,
        coalesce(month, year, 'all') AS period,
        CASE WHEN grouping(department) = 1 THEN 'all' WHEN grouping(category) = 1 THEN 'department'
             ELSE 'category' END AS product_level,
        department, category, CAST(sum(item_quantity) AS BIGINT) AS units,
        count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
        coalesce(sum(price), 0) AS gross,
        coalesce(sum(price) FILTER (WHERE status = 'cancelled'), 0) AS cancelled,
        coalesce(sum(price) FILTER (WHERE status = 'returned'), 0) AS returned
    FROM sales
    GROUP BY GROUPING SETS (
        (), (department), (department, category),
        (year), (year, department), (year, department, category),
        (year, month), (year, month, department), (year, month, department, category))
)
SELECT *, gross - cancelled - returned AS net FROM summed
