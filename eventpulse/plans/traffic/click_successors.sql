-- Each distinct click with the next one of its visit, if there is one.
SELECT url,
       (epoch_us(lead(click_ts) OVER in_order) - epoch_us(click_ts)) / 1e6 AS pause,
       if(pause <= 1800, lead(url) OVER in_order, NULL) AS next_url
FROM (SELECT DISTINCT * FROM click_events)
WHERE user_id IS NOT NULL AND url IS NOT NULL AND click_ts IS NOT NULL
WINDOW in_order AS (PARTITION BY user_id ORDER BY click_ts, click_id NULLS FIRST, url)
