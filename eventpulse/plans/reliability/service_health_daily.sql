SELECT error_ts::DATE AS error_date, service_name,
       count(*) FILTER (severity = 'WARN') AS warn_count,
       count(*) FILTER (severity = 'ERROR') AS error_count,
       count(*) FILTER (severity = 'FATAL') AS fatal_count,
       count(*) - warn_count - error_count - fatal_count AS other_count,
       count(DISTINCT minute_start) FILTER (severity = 'FATAL') AS fatal_minutes,
       (1440 - fatal_minutes) / 1440 AS fatal_free_share,
       first(minute_start ORDER BY minute_rows DESC, minute_start) AS worst_minute,
       max(minute_rows) AS worst_minute_rows
FROM (
    SELECT *, date_trunc('minute', error_ts) AS minute_start,
           count(*) OVER (PARTITION BY service_name, minute_start) AS minute_rows
    FROM error_events
    WHERE error_ts IS NOT NULL
)
GROUP BY error_date, service_name
