SELECT row_number() OVER (
           ORDER BY error_ts DESC NULLS LAST, error_id NULLS LAST, service_name NULLS LAST,
                    severity NULLS LAST, error_message NULLS LAST)::INT AS position,
       service_name, severity, error_message,
       strftime(error_ts, '%Y-%m-%d %H:%M:%S') AS error_time
FROM error_events
QUALIFY position <= 10
