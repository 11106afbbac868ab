SELECT topic, date_trunc('hour', broker_ts) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (event_ts > broker_ts + INTERVAL 1 SECOND) AS ahead_count,
       greatest(max(epoch_us(event_ts) - epoch_us(broker_ts)), 0) / 1e6 AS max_ahead_seconds,
       count(*) FILTER (event_ts < broker_ts - INTERVAL 30 DAY) AS reset_count,
       count(*) FILTER (epoch_us(event_ts) % 1000000 = 0) AS coarse_count
FROM {{timed_records}}
WHERE event_ts IS NOT NULL
GROUP BY ALL
