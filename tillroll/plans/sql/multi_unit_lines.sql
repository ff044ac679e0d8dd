SELECT order_id, product_id, item_quantity FROM clean_order_items WHERE item_quantity > 1
