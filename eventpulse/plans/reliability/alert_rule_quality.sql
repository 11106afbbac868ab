WITH alerts AS (
    SELECT service_name, error_ts FROM error_events
    WHERE severity = 'FATAL' AND error_ts IS NOT NULL AND service_name IS NOT NULL
), tickets AS (
    SELECT service_name, started_at, coalesce(ended_at, 'infinity') AS ended_at
    FROM service_incidents
    WHERE service_name IS NOT NULL
), judged AS (
    SELECT service_name, EXISTS (
        FROM tickets WHERE tickets.service_name = alerts.service_name
                       AND error_ts >= started_at AND error_ts < ended_at
    ) AS is_true
    FROM alerts
    UNION ALL BY NAME
    SELECT service_name, started_at, (
        SELECT min(error_ts) FROM alerts WHERE tickets.service_name = alerts.service_name
                                           AND error_ts >= started_at AND error_ts < ended_at
    ) AS first_hit
    FROM tickets
)
SELECT service_name,
       count(is_true) AS alert_count,
       count(*) FILTER (is_true) AS true_alerts,
       count(started_at) AS incident_count,
       count(first_hit) AS detected,
       true_alerts / nullif(alert_count, 0) AS alert_precision,
       detected / nullif(incident_count, 0) AS incident_recall,
       avg(epoch_us(first_hit) - epoch_us(started_at)) / 1e6 AS mean_detect_seconds
FROM judged
GROUP BY service_name
