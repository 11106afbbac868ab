WITH counts AS (
    SELECT coalesce(nullif(regexp_extract(url, '^/page/([a-z]+)', 1), ''), 'other') AS page,
           date_trunc('hour', click_ts) AS hour_start,
           count(*) AS clicks
    FROM click_events
    WHERE click_ts IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT page, hour_start, median(peer) AS typical, mad(peer) AS spread
    FROM (
        SELECT page, hour_start + to_days(unnest(range(1, 8))::INT) AS hour_start,
               clicks::DOUBLE AS peer
        FROM counts
    )
    WHERE hour_start <= (SELECT max(hour_start) FROM counts)
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT page, hour_start, coalesce(clicks, 0) AS click_count, typical, spread,
       CASE WHEN click_count > typical + 5 * greatest(spread, 1) THEN 'high'
            WHEN click_count < typical - 5 * greatest(spread, 1) THEN 'low'
            ELSE 'normal' END AS verdict
FROM usual LEFT JOIN counts USING (page, hour_start)
