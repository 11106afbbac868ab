SELECT 'orders_processed' AS table_name, count(*) AS row_count,
       min(order_ts) AS first_ts, max(order_ts) AS last_ts, sum(order_total) AS total
FROM {{orders_ingest}}
UNION ALL SELECT 'clicks_processed', count(*), min(click_ts), max(click_ts), NULL
FROM {{clicks_ingest}}
UNION ALL SELECT 'errors_processed', count(*), min(error_ts), max(error_ts), NULL
FROM {{errors_ingest}}
UNION ALL
SELECT 'orders_revenue_per_minute', count(*), min(window_end), max(window_end), sum(total_revenue)
FROM {{order_windows_stream}}
UNION ALL SELECT 'active_users_per_window', count(*), min(window_end), max(window_end), NULL
FROM {{exact_closed_user_windows}}
UNION ALL SELECT 'errors_per_minute', count(*), min(window_end), max(window_end), sum(error_count)
FROM {{error_windows_stream}}
UNION ALL SELECT 'alerts', count(*), min(alert_timestamp), max(alert_timestamp), sum(metric_value)
FROM {{fatal_alerts_without_ids}}
