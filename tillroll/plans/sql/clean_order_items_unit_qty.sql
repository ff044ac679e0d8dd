SELECT order_id, product_id, user_id, status, shipped_at, delivered_at, returned_at, sale_price,
    created_at, CAST(1 AS INTEGER) AS item_quantity
FROM clean_order_items
