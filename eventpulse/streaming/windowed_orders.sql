-- Each timed order message once for each of its windows.
SELECT *, window_start + INTERVAL 1 MINUTE AS window_end
FROM (
    SELECT *,
           time_bucket(INTERVAL 30 SECOND, order_ts) - to_seconds(unnest([0, 30])) AS window_start
    FROM {{decoded_orders}}
    WHERE order_ts IS NOT NULL
)
