SELECT hour_start, page, device, count(*) AS click_count, count(DISTINCT user_id) AS visitors
FROM (
    SELECT user_id,
           date_trunc('hour', click_ts) AS hour_start,
           coalesce(nullif(regexp_extract(url, '^/page/([a-z]+)', 1), ''), 'other') AS page,
           coalesce(nullif(translate(trim(device_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                     'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS device
    FROM click_events
    WHERE click_ts IS NOT NULL
)
GROUP BY hour_start, CUBE (page, device)
