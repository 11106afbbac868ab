WITH timed AS (
    SELECT topic, event_ts, time_bucket(INTERVAL 10 SECOND, broker_ts) AS slot
    FROM {{timed_records}}
    WHERE event_ts IS NOT NULL
), watched AS (
    SELECT *, max(event_ts) OVER (
        PARTITION BY topic ORDER BY epoch(slot) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest
    FROM timed
), choices AS (
    SELECT topic, unnest([30, 60, 120, 360, 900, 3600]) AS allowance_seconds
    FROM unnest(['orders_topic', 'clicks_topic', 'errors_topic']) AS topics(topic)
)
SELECT topic, allowance_seconds,
       count(event_ts) AS messages,
       count(*) FILTER (event_ts < newest - to_seconds(allowance_seconds)) AS late_messages,
       late_messages / nullif(messages, 0) AS late_share
FROM choices LEFT JOIN watched USING (topic)
GROUP BY topic, allowance_seconds
