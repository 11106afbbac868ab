SELECT user_id,
       count(*) FILTER (is_click) AS click_count,
       count(*) FILTER (NOT is_click) AS order_rows,
       count(*) FILTER (starts_with(url, '/page/cart')) AS cart_views,
       count(DISTINCT click_ts::DATE) AS active_days
FROM (
    SELECT user_id, url, click_ts, true AS is_click FROM click_events
    UNION ALL BY NAME SELECT user_id, false AS is_click FROM order_events
)
WHERE user_id IS NOT NULL
GROUP BY user_id
