WITH windowed AS {{windowed_orders}}
SELECT window_start, window_end, count(order_id) AS orders_count, sum(order_total) AS total_revenue
FROM windowed
WHERE window_end <= (SELECT max(order_ts) FROM windowed) - INTERVAL 2 MINUTE
GROUP BY ALL
