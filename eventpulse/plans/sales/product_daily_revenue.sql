WITH sales AS (
    SELECT order_ts::DATE AS order_date, product_id,
           count(*) AS order_rows,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           sum(cents)::BIGINT AS revenue_cents
    FROM {{stored_orders}}
    WHERE product_id IS NOT NULL AND order_ts IS NOT NULL
    GROUP BY ALL
)
SELECT sales.*,
       rank() OVER (PARTITION BY sales.order_date ORDER BY sales.revenue_cents DESC) AS day_rank,
       sales.revenue_cents
           / nullif(sum(sales.revenue_cents) OVER (PARTITION BY sales.order_date), 0) AS day_share,
       coalesce(earlier.revenue_cents, 0) AS previous_day_cents
FROM sales
LEFT JOIN sales AS earlier
  ON earlier.product_id = sales.product_id AND earlier.order_date = sales.order_date - 1
