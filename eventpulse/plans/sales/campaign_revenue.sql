WITH tagged AS (
    SELECT user_id, click_ts,
           regexp_extract(split_part(url, '#', 1), '^[^?]*[?](?:.*?&)??from=([^&]*)', 1, 's')
               AS campaign
    FROM click_events
    WHERE click_ts IS NOT NULL AND campaign <> ''
), credited AS (
    SELECT click_ts, campaign, cents
    FROM (SELECT *, row_number() OVER () AS order_row FROM {{stored_orders}})
    JOIN tagged USING (user_id)
    WHERE click_ts BETWEEN order_ts - INTERVAL 24 HOUR AND order_ts
    QUALIFY row_number() OVER (PARTITION BY order_row ORDER BY click_ts DESC, campaign DESC) = 1
)
SELECT click_ts::DATE AS click_date, campaign,
       count(*) - count(cents) AS click_count,
       count(cents) AS order_rows,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents,
       revenue_cents / click_count AS cents_per_click
FROM (FROM tagged UNION ALL BY NAME FROM credited)
GROUP BY click_date, campaign
