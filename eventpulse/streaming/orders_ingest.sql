SELECT order_id, user_id, product_id, quantity, price, order_total, status, order_ts
FROM {{decoded_orders}}
