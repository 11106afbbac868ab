WITH marks AS (
    SELECT DISTINCT date_trunc('hour', changed_at) + INTERVAL 1 HOUR AS as_of FROM order_changes
), states AS (
    SELECT as_of, op, row_after
    FROM marks JOIN order_changes ON changed_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY change_seq DESC) = 1
)
SELECT as_of, row_after.status AS status, count(*) AS orders,
       sum(coalesce(row_after.quantity
                    * try_cast(round(row_after.price * 100) AS BIGINT), 0))::BIGINT
           AS value_cents
FROM states
WHERE op <> 'd' AND row_after IS NOT NULL
GROUP BY ALL
