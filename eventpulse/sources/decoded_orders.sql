SELECT msg_partition, msg_offset, broker_ts, value,
       message ->> 'order_id' AS order_id,
       message ->> 'user_id' AS user_id,
       message ->> 'product_id' AS product_id,
       CASE WHEN json_type(message, 'quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(message ->> 'quantity' AS INTEGER) END AS quantity,
       CASE WHEN json_type(message, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(message ->> 'price' AS DOUBLE) END AS price,
       quantity * price AS order_total,
       message ->> 'status' AS status,
       message ->> 'order_time' AS order_time,
       event_ts AS order_ts
FROM {{timed_records}}
WHERE topic = 'orders_topic'
