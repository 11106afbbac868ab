SELECT order_id, placed.user_id, order_ts, order_total, click_id, url, device_type, click_ts
FROM (SELECT *, row_number() OVER () AS row_no FROM {{stored_orders}}) AS placed
LEFT JOIN click_events
  ON click_events.user_id = placed.user_id
 AND click_ts BETWEEN order_ts - INTERVAL 30 MINUTE AND order_ts
QUALIFY row_number() OVER (
    PARTITION BY row_no
    ORDER BY click_ts DESC,
             click_id DESC NULLS LAST, url DESC NULLS LAST, device_type DESC NULLS LAST
) = 1
