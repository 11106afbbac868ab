-- Each timed click message once for each of its windows.
SELECT *, window_start + INTERVAL 5 MINUTE AS window_end
FROM (
    SELECT *, date_trunc('minute', click_ts) - to_minutes(unnest(range(5))) AS window_start
    FROM {{decoded_clicks}}
    WHERE click_ts IS NOT NULL
)
