SELECT order_id, change_seq,
       row_after.user_id, row_after.product_id, row_after.quantity, row_after.price,
       row_after.quantity * row_after.price AS order_total,
       row_after.status, row_after.order_ts
FROM (
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1
)
WHERE op <> 'd' AND row_after IS NOT NULL
