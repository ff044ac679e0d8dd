SELECT order_id, created_at FROM clean_orders
