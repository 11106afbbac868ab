SELECT order_id, order_ts, user_id, product_id,
       quantity * price AS order_total,
       lag(order_id) OVER alike AS previous_order_id,
       (epoch_us(order_ts) - epoch_us(lag(order_ts) OVER alike)) / 1e6 AS seconds_after
FROM (SELECT DISTINCT * EXCLUDE (status) FROM order_events)
WHERE COLUMNS(*) IS NOT NULL
WINDOW alike AS (PARTITION BY user_id, product_id, quantity, price ORDER BY order_ts, order_id)
QUALIFY seconds_after <= 60
