SELECT ['status', 'day', NULL, 'all'][grouping(order_date, status) + 1] AS level,
       order_date, status,
       count(order_id) AS orders_count,
       count(DISTINCT user_id) AS buyers,
       coalesce(sum(order_total), 0) AS revenue,
       coalesce(sum(order_total) FILTER (tidy <> 'CANCELLED'), 0) AS net_revenue
FROM (
    SELECT order_id, user_id, order_total, order_ts::DATE AS order_date,
           translate(trim(stored.status, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS raised,
           coalesce(nullif(raised, ''), 'UNKNOWN') AS tidy,
           tidy AS status
    FROM {{stored_orders}} AS stored
)
GROUP BY ROLLUP (order_date, status)
HAVING count(*) > 0
