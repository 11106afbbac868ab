-- Each timed error message once for each of its windows.
SELECT *, window_start + INTERVAL 1 MINUTE AS window_end
FROM (
    SELECT *,
           time_bucket(INTERVAL 30 SECOND, error_ts) - to_seconds(unnest([0, 30])) AS window_start
    FROM {{decoded_errors}}
    WHERE error_ts IS NOT NULL
)
