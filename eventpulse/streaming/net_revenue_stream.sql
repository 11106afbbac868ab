SELECT date_trunc('hour', order_ts) AS hour_start,
       count(*) FILTER (NOT is_cancelled) AS net_orders,
       sum(if(is_cancelled, 0, cents))::BIGINT AS net_cents,
       count(*) FILTER (is_cancelled) AS cancelled_orders,
       sum(if(is_cancelled, cents, 0))::BIGINT AS cancelled_cents
FROM (
    SELECT order_ts,
           status IS NOT DISTINCT FROM 'CANCELLED' AS is_cancelled,
           coalesce(quantity * try_cast(round(price * 100) AS BIGINT), 0) AS cents
    FROM {{order_changes_upsert}}
    WHERE order_ts IS NOT NULL
)
GROUP BY ALL
