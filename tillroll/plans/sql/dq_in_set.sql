SELECT table_name, column_name, element_count, unexpected_count, unexpected_count = 0 AS success
FROM (
    SELECT 'users' AS table_name, 'gender' AS column_name, count(*) AS element_count,
        count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F')) AS unexpected_count
    FROM users
    UNION ALL
    SELECT 'orders', 'status', count(*),
        count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN
            ('Processing', 'Shipped', 'Complete', 'Returned', 'Cancelled'))
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', 'status', count(*),
        count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN
            ('Processing', 'Shipped', 'Complete', 'Returned', 'Cancelled'))
    FROM order_items)
