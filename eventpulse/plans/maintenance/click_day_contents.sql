-- What each day of the compacted click table must hold.
SELECT click_ts::DATE AS event_date,
       count(*) AS row_count,
       count(DISTINCT click_id) AS distinct_ids,
       coalesce(sum(strlen(url)), 0)::BIGINT AS url_bytes,
       min(click_ts) AS first_ts,
       max(click_ts) AS last_ts
FROM click_events
GROUP BY ALL
