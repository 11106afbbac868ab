SELECT service_name,
       trim(regexp_replace(regexp_replace(headline, '[0-9]+', '#', 'g'), '[ \t]+', ' ', 'g'), ' ')
           AS signature,
       count(*) AS occurrences,
       count(*) FILTER (severity = 'FATAL') AS fatal_count,
       min(error_ts) AS first_seen,
       max(error_ts) AS last_seen,
       coalesce(first_seen >= TIMESTAMPTZ '2025-03-09 00:00:00+00', false) AS is_new
FROM (
    SELECT *, translate(split_part(coalesce(error_message, ''), chr(10), 1),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS headline
    FROM error_events
)
GROUP BY service_name, signature
