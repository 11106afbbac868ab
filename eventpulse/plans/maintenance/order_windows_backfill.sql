SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(order_id) AS orders_count, sum(quantity * price) AS total_revenue
FROM (
    SELECT *,
           time_bucket(INTERVAL 30 SECOND, order_ts) - to_seconds(unnest([0, 30])) AS window_start
    FROM order_events
    WHERE order_ts IS NOT NULL
)
GROUP BY ALL
