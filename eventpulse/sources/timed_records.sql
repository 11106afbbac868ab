-- The records of all topics with their event time.
SELECT * EXCLUDE (time_text),
       CASE WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_ts
FROM (
    SELECT *, json_extract_string(message, replace(topic, 's_topic', '_time')) AS time_text
    FROM {{topic_records}}
)
