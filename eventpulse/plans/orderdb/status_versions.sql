WITH statuses AS (
    SELECT DISTINCT order_id, change_seq, op, changed_at,
           if(op = 'd', 'DELETED', row_after.status) AS status
    FROM order_changes
), marked AS (
    SELECT *,
           row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
               AS is_new
    FROM statuses
    WINDOW in_order AS (PARTITION BY order_id ORDER BY change_seq)
), numbered AS (
    SELECT *,
           count(*) FILTER (is_new) OVER (PARTITION BY order_id ORDER BY change_seq) AS version_no
    FROM marked
)
SELECT order_id, version_no::INT AS version_no, status,
       arg_min(changed_at, change_seq) AS valid_from,
       arg_min(op, change_seq) AS opened_by,
       count(*) AS changes
FROM numbered
GROUP BY ALL
