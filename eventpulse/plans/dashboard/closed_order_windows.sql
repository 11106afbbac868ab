SELECT *
FROM {{order_windows_backfill}}
WHERE window_end <= (SELECT max(order_ts) FROM order_events) - INTERVAL 2 MINUTE
