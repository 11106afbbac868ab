SELECT msg_partition, msg_offset, broker_ts,
       message ->> 'click_id' AS click_id,
       message ->> 'user_id' AS user_id,
       message ->> 'url' AS url,
       message ->> 'device_type' AS device_type,
       event_ts AS click_ts
FROM {{timed_records}}
WHERE topic = 'clicks_topic'
