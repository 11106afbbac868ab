WITH sales AS (
    SELECT order_ts::DATE AS order_date, product_id,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           sum(cents)::BIGINT AS cents
    FROM {{stored_orders}}
    WHERE product_id IS NOT NULL AND order_ts IS NOT NULL
    GROUP BY ALL
), day_before AS (
    SELECT order_date + 1 AS order_date, product_id, units AS old_units, cents AS old_cents
    FROM sales
), compared AS (
    SELECT *,
           coalesce(cents, 0) - coalesce(old_cents, 0) AS change,
           if(units > 0 AND old_units > 0,
              floor((units - old_units) * (old_cents / old_units))::BIGINT, NULL) AS volume
    FROM sales FULL JOIN day_before USING (order_date, product_id)
)
SELECT order_date,
       sum(old_cents)::BIGINT AS previous_cents,
       coalesce(sum(volume), 0)::BIGINT AS from_volume,
       coalesce(sum(change - volume), 0)::BIGINT AS from_price,
       coalesce(sum(change) FILTER (volume IS NULL), 0)::BIGINT AS from_range,
       sum(cents)::BIGINT AS revenue_cents
FROM compared
GROUP BY order_date
HAVING count(cents) > 0 AND count(old_cents) > 0
