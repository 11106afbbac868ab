WITH lives AS (
    SELECT min(changed_at) FILTER (op = 'c') AS created_at,
           min(changed_at) FILTER (status = 'DELIVERED') AS delivered_at,
           min(changed_at) FILTER (status IN ('DELIVERED', 'CANCELLED', 'DELETED')) AS finished_at,
           coalesce(finished_at, (SELECT max(changed_at) FROM order_changes)) AS ended_at
    FROM (SELECT *, if(op = 'd', 'DELETED', row_after.status) AS status FROM order_changes)
    GROUP BY order_id
), ages AS (
    SELECT (epoch_us(ended_at) - epoch_us(created_at)) // 3600000000 AS age_hours,
           count(*) AS ended,
           count(finished_at) AS finished,
           count(*) FILTER (ended_at = delivered_at) AS delivered
    FROM lives
    WHERE ended_at >= created_at
    GROUP BY ALL
), at_risk AS (
    SELECT age_hours,
           (SELECT sum(ended) FROM ages AS older WHERE older.age_hours >= ages.age_hours)::BIGINT
               AS watched,
           finished, delivered
    FROM ages
), chances AS (
    SELECT *, (SELECT coalesce(product(1 - finished / watched), 1) FROM at_risk AS younger
               WHERE younger.age_hours < at_risk.age_hours) AS still_open
    FROM at_risk
)
SELECT age_hours, watched, delivered,
       sum(still_open * delivered / watched) OVER (ORDER BY age_hours) AS delivered_share
FROM chances
