WITH records AS (
    SELECT order_id, row_after AS created
    FROM order_changes
    WHERE op = 'c'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq) = 1
), ids AS (
    SELECT order_id FROM records
    UNION
    SELECT order_id FROM order_events
    WHERE order_id IS NOT NULL AND order_ts >= (SELECT min(changed_at) FROM order_changes)
)
SELECT ids.order_id,
       count(event.order_id) AS event_rows,
       CASE WHEN event_rows = 0 THEN 'no_event'
            WHEN count(records.order_id) = 0 THEN 'no_record'
            WHEN bool_or(event.user_id IS NOT DISTINCT FROM created.user_id
                         AND event.product_id IS NOT DISTINCT FROM created.product_id
                         AND event.quantity IS NOT DISTINCT FROM created.quantity
                         AND event.price IS NOT DISTINCT FROM created.price) THEN 'match'
            ELSE 'mismatch' END AS verdict,
       max(created.quantity * created.price) AS recorded_total
FROM ids
LEFT JOIN records ON records.order_id = ids.order_id
LEFT JOIN order_events AS event ON event.order_id = ids.order_id
GROUP BY ids.order_id
