SELECT TIMESTAMPTZ '2025-03-09 23:55:00+00' AS threshold,
       sum(error_count) FILTER (window_end > '2025-03-09 23:55:00+00')::BIGINT AS raw_sum,
       coalesce(raw_sum, 0) AS current_errors,
       coalesce(strftime(max(window_end), '%Y-%m-%d %H:%M:%S'), 'N/A') AS latest_window_end
FROM {{error_windows_backfill}}
WHERE window_end <= (SELECT max(error_ts) FROM error_events) - INTERVAL 2 MINUTE
