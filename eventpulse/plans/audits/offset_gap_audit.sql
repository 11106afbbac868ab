SELECT topic, msg_partition,
       msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER in_order - 1 AS last_missing,
       last_missing - msg_offset AS missing,
       broker_ts AS before_ts,
       lead(broker_ts) OVER in_order AS after_ts
FROM {{topic_records}}
WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
