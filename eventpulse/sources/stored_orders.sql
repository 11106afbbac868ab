-- The stored orders with their total, in dollars and in whole cents.
SELECT *,
       quantity * price AS order_total,
       coalesce(quantity * try_cast(round(price * 100) AS BIGINT), 0) AS cents
FROM order_events
