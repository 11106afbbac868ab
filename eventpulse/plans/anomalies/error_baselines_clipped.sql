WITH RECURSIVE passes AS (
    SELECT service_name, count(*) AS all_minutes, list(errors) AS kept, 0 AS pass
    FROM {{errors_by_minute}}
    GROUP BY service_name
    UNION ALL
    SELECT service_name, all_minutes, [n FOR n IN kept IF n <= upper_limit], pass + 1
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_pop(kept) + 1e-9 AS upper_limit FROM passes)
    WHERE list_max(kept) > upper_limit
)
SELECT service_name, all_minutes AS minutes, len(kept) AS kept_minutes, pass AS rounds,
       list_avg(kept) AS baseline_mean,
       list_stddev_pop(kept) AS baseline_stddev,
       baseline_mean + 3 * baseline_stddev AS threshold
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY service_name)
