WITH paused AS (
    SELECT *,
           click_ts > lag(click_ts) OVER (PARTITION BY user_id ORDER BY click_ts)
               + INTERVAL 30 MINUTE AS is_break
    FROM click_events
    WHERE user_id IS NOT NULL AND click_ts IS NOT NULL
), numbered AS (
    SELECT *,
           1 + count(*) FILTER (is_break) OVER (PARTITION BY user_id ORDER BY click_ts)
               AS session_no
    FROM paused
), bounded AS (
    SELECT *, min(click_ts) OVER visit AS session_start, max(click_ts) OVER visit AS session_end
    FROM numbered
    WINDOW visit AS (PARTITION BY user_id, session_no)
)
SELECT user_id, session_no::INT AS session_no, session_start, session_end,
       (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_seconds,
       count(*) AS click_count,
       count(DISTINCT url) AS distinct_urls,
       min(url) FILTER (click_ts = session_start) AS entry_url,
       max(url) FILTER (click_ts = session_end) AS exit_url
FROM bounded
GROUP BY ALL
