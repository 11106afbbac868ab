WITH active AS (
    SELECT DISTINCT user_id, click_ts::DATE AS seen_on
    FROM click_events
    WHERE user_id IS NOT NULL AND click_ts IS NOT NULL
), daily AS (
    SELECT seen_on AS activity_date,
           count(*) AS active_users,
           count(*) FILTER (seen_before IS NULL) AS new_users,
           count(*) FILTER (seen_before = seen_on - 1) AS retained_users
    FROM (
        SELECT *, lag(seen_on) OVER (PARTITION BY user_id ORDER BY seen_on) AS seen_before
        FROM active
    )
    GROUP BY ALL
), weekly AS (
    SELECT *, (
        SELECT count(DISTINCT user_id) FROM active
        WHERE seen_on BETWEEN activity_date - 6 AND activity_date
    ) AS weekly_users
    FROM daily
)
SELECT *, active_users / weekly_users AS stickiness FROM weekly
