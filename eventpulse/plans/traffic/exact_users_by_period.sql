-- The exact counts that the visitor sketches estimate.
SELECT grain, date_trunc(grain, click_ts) AS period_start,
       count(*) AS click_count, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM click_events)
WHERE user_id IS NOT NULL AND click_ts IS NOT NULL
GROUP BY ALL
