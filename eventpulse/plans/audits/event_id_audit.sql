SELECT stream, event_id,
       count(*) AS row_count,
       count(DISTINCT content) AS versions,
       CASE WHEN versions = 1 THEN 'resent' WHEN versions = row_count THEN 'reused'
            ELSE 'both' END AS kind,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM (
    SELECT 'orders' AS stream, order_id AS event_id, order_ts AS ts, to_json(event) AS content
    FROM order_events AS event
    UNION ALL SELECT 'clicks', click_id, click_ts, to_json(event) FROM click_events AS event
    UNION ALL SELECT 'errors', error_id, error_ts, to_json(event) FROM error_events AS event
)
WHERE event_id IS NOT NULL
GROUP BY stream, event_id
HAVING row_count > 1
