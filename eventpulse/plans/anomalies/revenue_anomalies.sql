WITH trading AS (
    SELECT date_trunc('minute', order_ts) AS traded, sum(cents) AS cents
    FROM {{stored_orders}}
    WHERE order_ts IS NOT NULL
    GROUP BY ALL
), looks AS (
    SELECT minute_start, unnest(range(31)) AS back
    FROM (SELECT DISTINCT traded + to_minutes(unnest(range(31))) AS minute_start FROM trading)
    WHERE minute_start <= (SELECT max(traded) FROM trading)
)
SELECT minute_start,
       coalesce(sum(cents) FILTER (back = 0), 0)::BIGINT AS revenue_cents,
       avg(coalesce(cents, 0)) FILTER (back > 0) AS baseline_mean,
       stddev_samp(coalesce(cents, 0)) FILTER (back > 0) AS baseline_stddev,
       CASE WHEN revenue_cents > baseline_mean + 3 * baseline_stddev THEN 'spike'
            WHEN revenue_cents < baseline_mean - 3 * baseline_stddev THEN 'drop'
            ELSE 'normal' END AS verdict
FROM looks LEFT JOIN trading ON traded = minute_start - to_minutes(back)
GROUP BY minute_start
HAVING count(cents) FILTER (back > 0) >= 10
