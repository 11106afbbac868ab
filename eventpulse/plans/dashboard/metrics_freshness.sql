WITH metrics(metric_table, latest_event_ts, delay) AS (
    SELECT 'orders_revenue_per_minute', max(order_ts), INTERVAL 2 MINUTE FROM order_events
    UNION ALL SELECT 'active_users_per_window', max(click_ts), INTERVAL 6 MINUTE FROM click_events
    UNION ALL SELECT 'errors_per_minute', max(error_ts), INTERVAL 2 MINUTE FROM error_events
), ends(metric_table, window_end) AS (
    SELECT 'orders_revenue_per_minute', window_end FROM {{order_windows_backfill}}
    UNION SELECT 'active_users_per_window', window_end FROM {{active_users_backfill}}
    UNION SELECT 'errors_per_minute', window_end FROM {{error_windows_backfill}}
)
SELECT metric_table, latest_event_ts,
       max(window_end) FILTER (window_end <= latest_event_ts - delay) AS latest_window_end,
       count(*) FILTER (window_end > latest_event_ts - delay) AS open_windows,
       (epoch(TIMESTAMPTZ '2025-03-10 00:00:00+00') - epoch(latest_window_end))::BIGINT
           AS stale_seconds
FROM metrics LEFT JOIN ends USING (metric_table)
GROUP BY metric_table, latest_event_ts
