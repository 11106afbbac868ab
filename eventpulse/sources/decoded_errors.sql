SELECT msg_partition, msg_offset, broker_ts,
       message ->> 'error_id' AS error_id,
       message ->> 'service_name' AS service_name,
       message ->> 'error_message' AS error_message,
       message ->> 'severity' AS severity,
       event_ts AS error_ts
FROM {{timed_records}}
WHERE topic = 'errors_topic'
