SELECT error_id,
       'FATAL_ERROR' AS alert_type,
       'Fatal error in service: ' || service_name || ' - ' || error_message AS description,
       error_ts AS alert_timestamp,
       1.0::DOUBLE AS metric_value,
       if(error_ts < TIMESTAMPTZ '2025-03-07 00:00:00+00', 1, 2) AS load_no
FROM (SELECT DISTINCT * FROM error_events WHERE severity = 'FATAL')
