WITH arrivals AS (
    SELECT topic, broker_ts, date_trunc('minute', broker_ts) AS minute_start
    FROM {{topic_records}}
), beats AS (
    SELECT minute_start, unnest(['orders_topic', 'clicks_topic', 'errors_topic']) AS topic
    FROM (SELECT DISTINCT minute_start FROM arrivals)
    WHERE minute_start + INTERVAL 2 MINUTE <= (SELECT max(broker_ts) FROM arrivals)
)
SELECT minute_start, topic, count(broker_ts) AS messages, count(broker_ts) = 0 AS is_silent
FROM beats LEFT JOIN arrivals USING (minute_start, topic)
GROUP BY minute_start, topic
