SELECT row_number() OVER (
           ORDER BY order_ts DESC NULLS LAST, order_id NULLS LAST, user_id NULLS LAST,
                    status NULLS LAST, order_total NULLS LAST)::INT AS position,
       order_id, user_id, order_total,
       if(isfinite(order_total), format('${:,.2f}', order_total), NULL) AS total_text,
       status,
       strftime(order_ts, '%Y-%m-%d %H:%M:%S') AS order_time
FROM {{stored_orders}}
QUALIFY position <= 10
