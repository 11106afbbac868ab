SELECT date_trunc('minute', ts) AS minute_start,
       count(order_id) AS orders_count,
       coalesce(sum(order_total), 0) AS revenue,
       count(click_id) AS click_count,
       count(DISTINCT user_id) AS active_users,
       count(error_id) AS error_count,
       count(error_id) FILTER (severity = 'FATAL') AS fatal_count,
       error_count / nullif(orders_count, 0) AS errors_per_order,
       orders_count / nullif(active_users, 0) AS orders_per_user
FROM (
    SELECT order_ts AS ts, order_id, quantity * price AS order_total FROM order_events
    UNION ALL BY NAME SELECT click_ts AS ts, click_id, user_id FROM click_events
    UNION ALL BY NAME SELECT error_ts AS ts, error_id, severity FROM error_events
)
WHERE ts IS NOT NULL
GROUP BY minute_start
