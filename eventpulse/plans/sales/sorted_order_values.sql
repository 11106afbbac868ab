-- All order totals of each hour in rising order, to check estimated percentiles against.
SELECT date_trunc('hour', order_ts) AS hour_start,
       count(*) AS order_rows, avg(order_total) AS mean_total, max(order_total) AS max_total,
       list(order_total ORDER BY order_total) AS sorted_values
FROM {{stored_orders}}
WHERE order_ts IS NOT NULL AND isfinite(order_total)
GROUP BY ALL
