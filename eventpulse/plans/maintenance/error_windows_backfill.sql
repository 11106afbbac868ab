SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, service_name, severity,
       count(error_id) AS error_count
FROM (
    SELECT *,
           time_bucket(INTERVAL 30 SECOND, error_ts) - to_seconds(unnest([0, 30])) AS window_start
    FROM error_events
    WHERE error_ts IS NOT NULL
)
GROUP BY ALL
