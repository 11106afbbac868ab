WITH counts AS (FROM {{errors_by_minute}} WHERE service_name IS NOT NULL),
grid AS (
    SELECT *, unnest(range(6))::INT AS lag_minutes
    FROM (
        SELECT active, unnest((SELECT list(DISTINCT service_name) FROM counts)) AS service
        FROM (SELECT DISTINCT minute_start AS active FROM counts)
    )
), series AS (
    SELECT service, active, lag_minutes, coalesce(errors, 0) AS errors
    FROM grid
    LEFT JOIN counts ON service_name = service AND minute_start = active + to_minutes(lag_minutes)
)
SELECT x.service AS leader, y.service AS follower, y.lag_minutes,
       CASE WHEN min(x.errors) < max(x.errors) AND min(y.errors) < max(y.errors)
            THEN corr(x.errors, y.errors) END AS correlation,
       count(*) FILTER (x.errors > 0 AND y.errors > 0) AS joint_minutes
FROM series AS x JOIN series AS y ON x.active = y.active AND x.service <> y.service
WHERE x.lag_minutes = 0
GROUP BY ALL
