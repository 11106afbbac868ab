WITH amounts(metric, ts, amount) AS (
    SELECT 'orders', order_ts, (order_id IS NOT NULL)::DOUBLE
    FROM (SELECT DISTINCT * FROM order_events)
    UNION ALL
    SELECT 'revenue', order_ts, quantity * price FROM (SELECT DISTINCT * FROM order_events)
    UNION ALL SELECT 'errors', error_ts, (error_id IS NOT NULL)::DOUBLE
    FROM (SELECT DISTINCT * FROM error_events)
    UNION ALL
    SELECT 'active_users', time_bucket(INTERVAL 5 MINUTE, click_ts), count(DISTINCT user_id)
    FROM click_events GROUP BY ALL
    UNION ALL SELECT unnest(['orders', 'revenue', 'active_users', 'errors']), NULL, NULL
)
SELECT metric,
       coalesce(sum(amount) FILTER (period = '2025-03-09 23:55:00+00'), 0) AS current_value,
       coalesce(sum(amount) FILTER (period = '2025-03-09 23:50:00+00'), 0) AS previous_value,
       current_value / nullif(previous_value, 0) AS ratio
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS period FROM amounts)
GROUP BY metric
