WITH versions AS {{status_versions}}, moves AS (
    SELECT earlier.status AS from_status, later.status AS to_status,
           (epoch_us(later.valid_from) - epoch_us(earlier.valid_from)) / 1e6 AS lasted
    FROM versions AS earlier
    JOIN versions AS later
      ON later.order_id = earlier.order_id AND later.version_no = earlier.version_no + 1
    WHERE earlier.opened_by <> 'r'
)
SELECT from_status, to_status,
       count(*) AS transitions,
       avg(lasted) AS mean_seconds,
       list(lasted ORDER BY lasted)[ceil(0.5 * count(*))::BIGINT] AS median_seconds,
       list(lasted ORDER BY lasted)[ceil(0.95 * count(*))::BIGINT] AS p95_seconds,
       max(lasted) AS max_seconds
FROM moves
GROUP BY from_status, to_status
