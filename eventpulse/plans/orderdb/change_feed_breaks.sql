WITH linked AS (
    SELECT *,
           lag(change_seq) OVER in_order AS previous_seq,
           lag(CASE WHEN op <> 'd' THEN row_after END) OVER in_order AS left_behind
    FROM (SELECT DISTINCT * FROM order_changes)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY change_seq)
)
SELECT order_id, previous_seq, change_seq, changed_at,
       CASE WHEN previous_seq IS NULL THEN 'no_start'
            WHEN left_behind IS NULL THEN 'not_alive'
            WHEN row_before IS NOT NULL AND row_before IS DISTINCT FROM left_behind
                THEN 'other_state'
       END AS kind
FROM linked
WHERE op IN ('u', 'd') AND kind IS NOT NULL
