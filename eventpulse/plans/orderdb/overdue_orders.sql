WITH versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to
    FROM {{status_versions}}
), limits AS (
    SELECT status, list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS limit_seconds
    FROM (SELECT *, (epoch_us(valid_to) - epoch_us(valid_from)) / 1e6 AS seconds FROM versions)
    WHERE valid_to IS NOT NULL AND opened_by <> 'r'
    GROUP BY status
), waiting AS (
    SELECT order_id, status, valid_from,
           ((SELECT epoch_us(max(changed_at)) FROM order_changes) - epoch_us(valid_from)) / 1e6
               AS waiting_seconds
    FROM versions
    WHERE valid_to IS NULL AND coalesce(status, '') NOT IN ('DELIVERED', 'CANCELLED', 'DELETED')
)
SELECT waiting.*, limit_seconds
FROM waiting JOIN limits ON waiting.status IS NOT DISTINCT FROM limits.status
WHERE waiting_seconds > limit_seconds
