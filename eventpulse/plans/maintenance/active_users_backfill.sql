SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT user_id) AS active_users
FROM (
    SELECT user_id, date_trunc('minute', click_ts) - to_minutes(unnest(range(5))) AS window_start
    FROM click_events
    WHERE click_ts IS NOT NULL
)
GROUP BY ALL
