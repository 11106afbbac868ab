WITH windowed AS {{windowed_errors}}
SELECT window_start, window_end, service_name, severity, count(error_id) AS error_count
FROM windowed
WHERE window_end <= (SELECT max(error_ts) FROM windowed) - INTERVAL 2 MINUTE
GROUP BY ALL
