WITH RECURSIVE fatal AS MATERIALIZED (
    SELECT service_name, error_ts, error_id,
           row_number() OVER (
               PARTITION BY service_name ORDER BY error_ts, msg_partition, msg_offset) AS turn
    FROM {{decoded_errors}}
    WHERE severity = 'FATAL' AND error_ts IS NOT NULL
), notices AS (
    SELECT service_name, error_ts, turn, 0::BIGINT AS held_back FROM fatal WHERE turn = 1
    UNION ALL
    SELECT fatal.service_name, min(fatal.error_ts), min(fatal.turn),
           min(fatal.turn) - notices.turn - 1
    FROM notices
    JOIN fatal ON fatal.service_name IS NOT DISTINCT FROM notices.service_name
              AND fatal.error_ts >= notices.error_ts + INTERVAL 10 MINUTE
    GROUP BY fatal.service_name, notices.turn
)
SELECT fatal.service_name, fatal.error_ts AS alert_timestamp, error_id, held_back
FROM notices
JOIN fatal ON fatal.service_name IS NOT DISTINCT FROM notices.service_name
          AND fatal.turn = notices.turn
