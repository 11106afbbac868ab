WITH orders AS (
    SELECT user_id, cents, order_ts::DATE AS order_date,
           min(order_ts::DATE) OVER (PARTITION BY user_id) AS cohort_date
    FROM {{stored_orders}}
    WHERE user_id IS NOT NULL AND year(order_ts) > 2000
), sizes AS (
    SELECT cohort_date, count(DISTINCT user_id) AS members FROM orders GROUP BY ALL
), cohort_days AS (
    SELECT cohort_date, (order_date - cohort_date)::INT AS days_since,
           count(DISTINCT user_id) AS buyers,
           sum(cents)::BIGINT AS revenue_cents
    FROM orders
    GROUP BY ALL
)
SELECT cohort_days.*,
       buyers / members AS retention,
       sum(revenue_cents) OVER (PARTITION BY cohort_date ORDER BY days_since) / members
           AS cents_per_member
FROM cohort_days JOIN sizes USING (cohort_date)
