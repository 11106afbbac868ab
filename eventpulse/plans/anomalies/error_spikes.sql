WITH counts AS (FROM {{errors_by_minute}} WHERE service_name IS NOT NULL)
SELECT judged.service_name,
       judged.minute_start AS alert_timestamp,
       'ERROR_SPIKE' AS alert_type,
       'Error spike in service: ' || judged.service_name AS description,
       judged.errors::DOUBLE AS metric_value,
       avg(coalesce(earlier.errors, 0)) AS baseline_mean,
       (judged.errors - baseline_mean) / greatest(1, stddev_samp(coalesce(earlier.errors, 0)))
           AS score
FROM (SELECT *, minute_start - to_minutes(unnest(range(1, 31))) AS looked_at FROM counts) AS judged
LEFT JOIN counts AS earlier
  ON earlier.service_name = judged.service_name AND earlier.minute_start = looked_at
GROUP BY judged.service_name, judged.minute_start, judged.errors
HAVING score > 3 + 1e-12
