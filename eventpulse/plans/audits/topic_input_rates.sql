SELECT topic, minute_start,
       sum(records)::BIGINT AS messages,
       messages / 60 AS per_second,
       coalesce(sum(size), 0)::BIGINT AS value_bytes,
       count(*) AS active_partitions,
       first(msg_partition ORDER BY records DESC, msg_partition) AS busiest_partition,
       max(records) / messages AS busiest_share
FROM (
    SELECT topic, date_trunc('minute', broker_ts) AS minute_start, msg_partition,
           count(*) AS records, sum(strlen(value)) AS size
    FROM {{topic_records}}
    GROUP BY ALL
)
GROUP BY topic, minute_start
