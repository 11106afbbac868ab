WITH activity AS (
    FROM (
        SELECT user_id, click_ts AS ts, false AS is_order, NULL::DOUBLE AS order_total
        FROM {{decoded_clicks}}
        UNION ALL SELECT user_id, order_ts, true, order_total FROM {{decoded_orders}}
    )
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS is_break
    FROM activity
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM paused
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) FILTER (NOT is_order) AS click_count,
       count(*) FILTER (is_order) AS order_rows,
       coalesce(sum(order_total), 0) AS revenue
FROM numbered
GROUP BY user_id, session_no
HAVING max(ts) + INTERVAL 36 MINUTE <= (SELECT max(ts) FROM activity WHERE NOT is_order)
   AND max(ts) + INTERVAL 32 MINUTE <= (SELECT max(ts) FROM activity WHERE is_order)
