SELECT error_id, service_name, error_message, severity, error_ts FROM {{decoded_errors}}
