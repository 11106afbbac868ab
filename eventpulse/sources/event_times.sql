SELECT 'orders' AS stream, order_ts AS event_ts FROM order_events WHERE order_ts IS NOT NULL
UNION ALL SELECT 'clicks', click_ts FROM click_events WHERE click_ts IS NOT NULL
UNION ALL SELECT 'errors', error_ts FROM error_events WHERE error_ts IS NOT NULL
