SELECT msg_partition, msg_offset, order_id,
       CASE
           WHEN coalesce(order_id, user_id, product_id, status, order_time) IS NULL
                AND quantity IS NULL AND price IS NULL THEN 'unreadable'
           WHEN '' IN (coalesce(order_id, ''), coalesce(user_id, ''), coalesce(product_id, ''))
                THEN 'missing_id'
           WHEN order_ts IS NULL THEN 'bad_time'
           WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
           WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price'
           WHEN status IS NULL
                OR status NOT IN ('CREATED', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED')
                THEN 'bad_status'
           ELSE 'ok'
       END AS verdict,
       CASE WHEN verdict <> 'ok' THEN value END AS raw_value
FROM {{decoded_orders}}
