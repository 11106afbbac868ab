SELECT row_number() OVER (
           ORDER BY error_ts DESC, error_id NULLS LAST, description NULLS LAST)::INT AS position,
       'FATAL_ERROR' AS alert_type,
       description,
       strftime(error_ts, '%H:%M:%S') AS alert_time
FROM (
    SELECT *, 'Fatal error in service: ' || service_name || ' - ' || error_message AS description
    FROM error_events
    WHERE severity = 'FATAL' AND error_ts >= TIMESTAMPTZ '2025-03-09 23:50:00+00'
)
QUALIFY position <= 5
