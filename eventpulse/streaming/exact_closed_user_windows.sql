-- The exact counts that the active users stream estimates.
WITH windowed AS {{windowed_clicks}}
SELECT window_start, window_end, count(DISTINCT user_id) AS active_users
FROM windowed
WHERE window_end <= (SELECT max(click_ts) FROM windowed) - INTERVAL 6 MINUTE
GROUP BY ALL
