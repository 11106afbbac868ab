WITH counted AS (
    SELECT service_name, error_ts AS ts, 1 AS failures, NULL AS requests
    FROM error_events
    WHERE severity IN ('ERROR', 'FATAL')
    UNION ALL
    SELECT service_name, minute_start, 0, requests
    FROM (SELECT DISTINCT * FROM service_requests WHERE requests > 0)
), minutes AS (
    SELECT coalesce(nullif(translate(trim(service_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                     'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS service_name,
           date_trunc('minute', ts) AS minute_start,
           sum(failures)::BIGINT AS failures,
           sum(requests) AS requests,
           if(count(requests) > 0, sum(failures), NULL) AS measured
    FROM counted
    WHERE ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT service_name, minute_start, failures,
       sum(measured) OVER recent / sum(requests) OVER recent / 0.01 AS short_burn,
       sum(measured) OVER hourly / sum(requests) OVER hourly / 0.01 AS long_burn,
       coalesce(short_burn > 14.4 AND long_burn > 14.4, false) AS should_page
FROM minutes
WINDOW recent AS (PARTITION BY service_name ORDER BY minute_start
                  RANGE INTERVAL 4 MINUTE PRECEDING),
       hourly AS (PARTITION BY service_name ORDER BY minute_start
                  RANGE INTERVAL 59 MINUTE PRECEDING)
QUALIFY failures > 0
