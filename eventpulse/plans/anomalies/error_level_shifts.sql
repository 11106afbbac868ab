-- Walks through each service's minutes one at a time. Amounts are millionths of an error.
WITH RECURSIVE counts AS (
    SELECT service_name, date_trunc('minute', error_ts) AS minute_start,
           date_trunc('hour', error_ts) AS hour_start, count(*) * 1000000 AS errors
    FROM error_events
    WHERE service_name IS NOT NULL AND error_ts IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT service_name, hour_start, sum(errors) AS errors FROM counts GROUP BY ALL
), levels AS (
    SELECT own.service_name, own.hour_start,
           sum(if(past.service_name = own.service_name, past.errors, 0))
               // (60 * count(DISTINCT past.hour_start)) AS normal
    FROM hours AS own JOIN hours AS past
        ON past.hour_start < own.hour_start
        AND past.hour_start >= own.hour_start - INTERVAL 168 HOUR
    GROUP BY ALL
    HAVING count(DISTINCT past.hour_start) >= 12
), steps AS MATERIALIZED (
    SELECT *,
           row_number() OVER in_order AS step,
           coalesce(date_diff('minute', lag(minute_start) OVER in_order, minute_start) - 1, 0)
               AS quiet_minutes
    FROM counts JOIN levels USING (service_name, hour_start)
    WINDOW in_order AS (PARTITION BY service_name ORDER BY minute_start)
), piles AS (
    SELECT service_name, step, minute_start AS started_at, greatest(errors - 2 * normal, 0) AS pile
    FROM steps
    WHERE step = 1
    UNION ALL
    SELECT service_name, steps.step,
           if(pile > 2 * normal * quiet_minutes, started_at, minute_start),
           greatest(greatest(pile - 2 * normal * quiet_minutes, 0) + errors - 2 * normal, 0)
    FROM piles JOIN steps USING (service_name)
    WHERE steps.step = piles.step + 1
)
SELECT service_name, started_at,
       min(minute_start) AS detected_at,
       first(minute_start ORDER BY pile DESC, minute_start) AS peaked_at,
       max(pile) / 1e6 AS excess_errors
FROM piles JOIN steps USING (service_name, step)
WHERE pile >= greatest(30 * normal, 20000000)
GROUP BY ALL
