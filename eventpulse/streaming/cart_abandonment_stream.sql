WITH cart_views AS (
    SELECT msg_partition, msg_offset, user_id, click_ts, click_ts + INTERVAL 30 MINUTE AS deadline
    FROM {{decoded_clicks}}
    WHERE starts_with(url, '/page/cart') AND user_id IS NOT NULL AND click_ts IS NOT NULL
), purchases AS (
    SELECT user_id AS buyer, order_ts FROM {{decoded_orders}} WHERE user_id IS NOT NULL
)
SELECT *
FROM cart_views
WHERE deadline < (SELECT max(click_ts) FROM cart_views) - INTERVAL 6 MINUTE
  AND deadline < (SELECT max(order_ts) FROM purchases) - INTERVAL 2 MINUTE
  AND NOT EXISTS (FROM purchases WHERE buyer = user_id AND order_ts BETWEEN click_ts AND deadline)
