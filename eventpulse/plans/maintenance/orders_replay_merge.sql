SELECT order_id, user_id, product_id, quantity, price, order_total, status, order_ts,
       'stored' AS origin
FROM {{stored_orders}}
UNION ALL
SELECT order_id, user_id, product_id, quantity, price, order_total, status, order_ts, 'replayed'
FROM {{decoded_orders}} ANTI JOIN order_events USING (order_id, order_ts)
WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_ts ORDER BY broker_ts, msg_partition, msg_offset) = 1
