SELECT user_id,
       count(*) AS click_count,
       count(*) FILTER (pace > 20) AS burst_clicks,
       min(click_ts) FILTER (pace > 20) AS first_burst_ts,
       max(pace) AS peak_pace,
       first(click_ts ORDER BY pace DESC, click_ts) AS peak_ts
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(click_ts)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS pace
    FROM (SELECT DISTINCT * FROM click_events WHERE user_id IS NOT NULL AND click_ts IS NOT NULL)
)
GROUP BY user_id
HAVING peak_pace > 20
