WITH views AS (
    SELECT click_ts::DATE AS view_date, user_id, click_ts,
           regexp_extract(url, '^/page/product/([^/?#]+)', 1) AS product_id
    FROM click_events
    WHERE user_id IS NOT NULL AND click_ts IS NOT NULL AND product_id <> ''
), followed AS (
    SELECT *, EXISTS (
        FROM order_events AS orders
        WHERE orders.user_id = views.user_id AND orders.product_id = views.product_id
          AND order_ts::DATE = view_date AND order_ts >= click_ts
    ) AS has_bought
    FROM views
)
SELECT view_date, product_id,
       count(*) AS views,
       count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (has_bought) AS buyers,
       buyers / viewers AS conversion
FROM followed
GROUP BY view_date, product_id
