SELECT order_id, return_status FROM returns_clean
