SELECT window_start, window_end, service_name, severity,
       count(error_id) AS error_count,
       count(error_id) FILTER (is_late) AS late_count,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated'
            ELSE 'kept' END AS action
FROM (SELECT *, broker_ts > error_ts + INTERVAL 2 MINUTE AS is_late FROM {{windowed_errors}})
GROUP BY ALL
