SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS bucket_start,
       count(*) FILTER (stream = 'orders') AS order_rows,
       count(*) FILTER (stream = 'clicks') AS click_rows,
       count(*) FILTER (stream = 'errors') AS error_rows
FROM {{event_times}}
GROUP BY ALL
