SELECT 'FATAL_ERROR' AS alert_type,
       'Fatal error in service: ' || service_name || ' - ' || error_message AS description,
       error_ts AS alert_timestamp,
       1.0::DOUBLE AS metric_value
FROM {{decoded_errors}}
WHERE severity = 'FATAL'
