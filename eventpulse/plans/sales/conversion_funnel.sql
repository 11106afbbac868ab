WITH viewers AS (
    SELECT click_ts::DATE AS funnel_date, user_id AS visitor, min(click_ts) AS viewed_at
    FROM click_events
    WHERE starts_with(url, '/page/product') AND user_id IS NOT NULL AND click_ts IS NOT NULL
    GROUP BY ALL
), with_cart AS (
    SELECT *, (
        SELECT min(click_ts) FROM click_events
        WHERE user_id = visitor AND click_ts::DATE = funnel_date AND click_ts >= viewed_at
          AND starts_with(url, '/page/cart')
    ) AS carted_at
    FROM viewers
), with_checkout AS (
    SELECT *, (
        SELECT min(click_ts) FROM click_events
        WHERE user_id = visitor AND click_ts::DATE = funnel_date AND click_ts >= carted_at
          AND starts_with(url, '/page/checkout')
    ) AS checked_out_at
    FROM with_cart
), with_order AS (
    SELECT *, (
        SELECT min(order_ts) FROM order_events
        WHERE user_id = visitor AND order_ts::DATE = funnel_date AND order_ts >= checked_out_at
    ) AS ordered_at
    FROM with_checkout
)
SELECT funnel_date, count(*) AS viewed, count(carted_at) AS carted,
       count(checked_out_at) AS checked_out, count(ordered_at) AS ordered,
       ordered / viewed AS conversion
FROM with_order
GROUP BY funnel_date
