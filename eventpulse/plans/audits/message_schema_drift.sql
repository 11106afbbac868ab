WITH members AS (
    SELECT topic, broker_ts, message, unnest(coalesce(json_keys(message), [NULL])) AS field
    FROM {{topic_records}}
), typed AS (
    SELECT *,
           lower(json_type(message, '/' || replace(replace(field, '~', '~0'), '/', '~1'))) AS found,
           CASE WHEN message IS NULL THEN 'unreadable' WHEN found = 'varchar' THEN 'string'
                WHEN found IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE found END AS kind,
           CASE topic
               WHEN 'orders_topic' THEN
                   ['order_id', 'user_id', 'product_id', 'quantity', 'price',
                    'order_time', 'status']
               WHEN 'clicks_topic' THEN ['click_id', 'user_id', 'url', 'device_type', 'click_time']
               ELSE ['error_id', 'service_name', 'error_message', 'severity', 'error_time']
           END AS declared
    FROM members
)
SELECT topic, field, kind AS json_type,
       count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       bool_and(field IS NOT NULL AND list_contains(declared, field)
                AND kind IN ('null', if(field IN ('quantity', 'price'), 'number', 'string')))
           AS expected
FROM typed
GROUP BY ALL
