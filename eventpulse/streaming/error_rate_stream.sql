WITH sales AS {{windowed_orders}}, failures AS {{windowed_errors}}
SELECT window_start, window_end,
       count(order_id) AS orders_count,
       count(error_id) AS error_count,
       count(error_id) / nullif(count(order_id), 0) AS errors_per_order
FROM (FROM sales UNION ALL BY NAME FROM failures)
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(order_ts) FROM sales)
  AND window_end + INTERVAL 2 MINUTE <= (SELECT max(error_ts) FROM failures)
GROUP BY window_start, window_end
