SELECT order_id, version_no, status, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current,
       changes
FROM {{status_versions}}
