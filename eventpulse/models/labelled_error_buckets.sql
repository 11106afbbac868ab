-- The held-out examples of the outage model.
SELECT *, EXISTS (
    FROM service_incidents AS ticket
    WHERE ticket.service_name = buckets.service_name
      AND started_at < bucket_start + INTERVAL 5 MINUTE
      AND (ended_at IS NULL OR ended_at > bucket_start)
) AS label
FROM (
    SELECT service_name, time_bucket(INTERVAL 5 MINUTE, error_ts) AS bucket_start,
           count(*) AS error_rows
    FROM error_events
    WHERE service_name IS NOT NULL AND error_ts >= TIMESTAMPTZ '2025-03-08 00:00:00+00'
    GROUP BY ALL
) AS buckets
