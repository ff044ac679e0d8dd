SELECT month, status, count(*) AS orders,
    CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM (
    SELECT order_id, strftime(timezone('UTC', created_at), '%Y-%m') AS month, status
    FROM (
        SELECT order_id, created_at, s AS status,
            row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC,
                CASE s WHEN 'Processing' THEN 1 WHEN 'Shipped' THEN 2 WHEN 'Complete' THEN 3
                       WHEN 'Returned' THEN 4 WHEN 'Cancelled' THEN 5 ELSE 6 END DESC) AS rn
        FROM (SELECT order_id, created_at,
                CASE lower(trim(status)) WHEN 'processing' THEN 'Processing' WHEN 'shipped' THEN 'Shipped'
                     WHEN 'complete' THEN 'Complete' WHEN 'returned' THEN 'Returned'
                     WHEN 'cancelled' THEN 'Cancelled' ELSE 'Other' END AS s
              FROM shop_orders WHERE order_id IS NOT NULL AND created_at IS NOT NULL))
    WHERE rn = 1)
GROUP BY month, status
