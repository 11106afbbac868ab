WITH timed AS (FROM {{decoded_errors}} WHERE error_ts IS NOT NULL),
counts AS (
    SELECT service_name, date_trunc('minute', error_ts) AS minute_start, count(*) AS error_rows
    FROM timed
    GROUP BY ALL
), levels AS (
    SELECT *, (
        SELECT coalesce(sum(0.1 * earlier.error_rows * pow(
                   0.9, (epoch(counts.minute_start) - epoch(earlier.minute_start)) / 60 - 1)), 0)
        FROM counts AS earlier
        WHERE earlier.service_name IS NOT DISTINCT FROM counts.service_name
          AND earlier.minute_start < counts.minute_start
    ) AS weighted
    FROM counts
)
SELECT service_name, minute_start, error_rows,
       if(weighted < 1e-9, 0, weighted) AS expected,
       error_rows >= 5 AND error_rows - 3 * expected > 1e-6 AS is_spike
FROM levels
WHERE minute_start + INTERVAL 3 MINUTE <= (SELECT max(error_ts) FROM timed)
