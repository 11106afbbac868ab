-- What the forecast is held against.
WITH wanted AS (
    SELECT product_id,
           TIMESTAMPTZ '2025-03-09 00:00:00+00' + to_hours(unnest(range(24))) AS hour_start
    FROM (
        SELECT DISTINCT product_id FROM order_events
        WHERE product_id IS NOT NULL AND order_ts < TIMESTAMPTZ '2025-03-09 00:00:00+00'
    )
)
SELECT product_id, hour_start, count(order_ts) AS actual
FROM wanted
LEFT JOIN (SELECT *, date_trunc('hour', order_ts) AS hour_start FROM order_events)
    USING (product_id, hour_start)
GROUP BY ALL
