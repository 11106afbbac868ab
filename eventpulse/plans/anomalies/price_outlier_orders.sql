WITH priced AS (FROM order_events WHERE product_id IS NOT NULL AND isfinite(price)),
usual AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM priced
    WHERE price > 0
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT order_id, product_id, order_ts, price, usual_price,
       if(price > usual_price, 'high', 'low') AS direction
FROM priced JOIN usual USING (product_id)
WHERE price > 4 * usual_price OR price < usual_price / 4
