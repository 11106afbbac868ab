WITH paused AS (
    SELECT *,
           error_ts > lag(error_ts) OVER (PARTITION BY service_name ORDER BY error_ts)
                      + INTERVAL 5 MINUTE AS is_break
    FROM error_events
    WHERE severity = 'FATAL' AND error_ts IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (is_break) OVER (PARTITION BY service_name ORDER BY error_ts) AS episode
    FROM paused
), counted AS (
    SELECT *, count(error_message) OVER (PARTITION BY service_name, episode, error_message) AS uses
    FROM numbered
)
SELECT service_name,
       min(error_ts) AS started_at,
       max(error_ts) AS ended_at,
       count(*) AS alert_count,
       first(error_message ORDER BY uses DESC, error_message) AS top_message,
       (epoch_us(min(error_ts))
        - epoch_us(lag(max(error_ts)) OVER (PARTITION BY service_name ORDER BY episode))) / 1e6
           AS quiet_seconds
FROM counted
GROUP BY service_name, episode
