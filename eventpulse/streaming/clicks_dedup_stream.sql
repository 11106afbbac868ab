SELECT DISTINCT * FROM {{clicks_ingest}} WHERE click_id IS NOT NULL AND click_ts IS NOT NULL
