SELECT service_name, date_trunc('minute', error_ts) AS minute_start, count(*) AS errors
FROM error_events
WHERE error_ts IS NOT NULL
GROUP BY ALL
