-- The fields that are read back from the published messages.
SELECT topic, event_id,
       replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_text,
       detail
FROM (
    SELECT 'orders_topic' AS topic, order_id AS event_id, order_ts AS event_ts, status AS detail
    FROM order_events
    UNION ALL SELECT 'clicks_topic', click_id, click_ts, url FROM click_events
    UNION ALL SELECT 'errors_topic', error_id, error_ts, error_message FROM error_events
)
