WITH sold AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, order_ts) AS window_start
    FROM {{decoded_orders}}
    WHERE product_id IS NOT NULL AND order_ts IS NOT NULL
), sales AS (
    SELECT window_start, product_id,
           coalesce(sum(quantity), 0)::BIGINT AS units, count(*) AS order_rows
    FROM sold
    WHERE window_start + INTERVAL 12 MINUTE <= (SELECT max(order_ts) FROM sold)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product_id)::INT
           AS position,
       product_id, units, order_rows
FROM sales
QUALIFY position <= 5
