-- All lags of each topic and hour in rising order, to check estimated percentiles against.
SELECT topic, date_trunc('hour', broker_ts) AS hour_start,
       count(*) AS messages, min(lag) AS min_lag, max(lag) AS max_lag,
       list(lag ORDER BY lag) AS sorted_values
FROM (SELECT *, (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 AS lag FROM {{timed_records}})
WHERE event_ts IS NOT NULL
GROUP BY ALL
