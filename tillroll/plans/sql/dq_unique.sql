SELECT table_name, column_name, element_count, unexpected_count, unexpected_count = 0 AS success
FROM (
    SELECT 'orders' AS table_name, 'order_id' AS column_name,
        (SELECT count(*) FROM shop_orders) AS element_count,
        (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM shop_orders
            WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS unexpected_count
    UNION ALL
    SELECT 'order_items', 'id', (SELECT count(*) FROM order_items),
        (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM order_items
            WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL
    SELECT 'products', 'id', (SELECT count(*) FROM products),
        (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM products
            WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL
    SELECT 'users', 'id', (SELECT count(*) FROM users),
        (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM users
            WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL
    SELECT 'distribution_centers', 'id', (SELECT count(*) FROM distribution_centers),
        (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM distribution_centers
            WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)))
