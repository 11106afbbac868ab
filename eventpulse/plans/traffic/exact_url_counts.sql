-- The exact counts that the heavy hitter sketch estimates.
SELECT click_ts::DATE AS click_date, url, count(*) AS clicks,
       (sum(count(*)) OVER (PARTITION BY click_date))::BIGINT AS day_clicks
FROM click_events
WHERE url IS NOT NULL AND click_ts IS NOT NULL
GROUP BY click_date, url
