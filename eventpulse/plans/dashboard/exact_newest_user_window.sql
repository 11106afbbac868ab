-- The exact count that the active users tile estimates.
SELECT max(window_end) AS window_end, coalesce(arg_max(active_users, window_end), 0) AS active_users
FROM {{active_users_backfill}} AS counted
WHERE counted.window_end <= (SELECT max(click_ts) FROM click_events) - INTERVAL 6 MINUTE
