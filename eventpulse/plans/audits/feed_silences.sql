WITH times AS {{event_times}}, gaps AS (
    SELECT stream,
           lag(event_ts) OVER (PARTITION BY stream ORDER BY event_ts) AS silent_from,
           event_ts AS silent_until,
           (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
    FROM times
    QUALIFY silent_seconds > 300
)
SELECT *, (
    SELECT count(*) FROM times
    WHERE times.stream <> gaps.stream AND event_ts > silent_from AND event_ts < silent_until
) AS other_events
FROM gaps
