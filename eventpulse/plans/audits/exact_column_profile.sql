-- The column profile with the exact number of distinct values.
WITH cells AS (
    FROM (SELECT 'orders' AS stream, order_ts::DATE AS event_date, COLUMNS(*)::VARCHAR
          FROM order_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (stream, event_date))))
    UNION ALL
    FROM (SELECT 'clicks' AS stream, click_ts::DATE AS event_date, COLUMNS(*)::VARCHAR
          FROM click_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (stream, event_date))))
    UNION ALL
    FROM (SELECT 'errors' AS stream, error_ts::DATE AS event_date, COLUMNS(*)::VARCHAR
          FROM error_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (stream, event_date))))
)
SELECT stream, event_date, column_name,
       count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
       count(DISTINCT cell) AS distinct_values
FROM cells
GROUP BY ALL
