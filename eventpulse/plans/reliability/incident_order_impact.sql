WITH spans AS (
    SELECT incident_id, service_name,
           epoch_us(started_at) AS began,
           epoch_us(coalesce(ended_at, TIMESTAMPTZ '2025-03-10 00:00:00+00')) - began AS lasted
    FROM service_incidents
)
SELECT incident_id, service_name,
       count(order_id) FILTER (epoch_us(order_ts) >= began) AS orders_during,
       count(order_id) FILTER (epoch_us(order_ts) < began) AS orders_before,
       coalesce(sum(quantity * price) FILTER (epoch_us(order_ts) >= began), 0) AS revenue_during,
       coalesce(sum(quantity * price) FILTER (epoch_us(order_ts) < began), 0) AS revenue_before,
       orders_during / nullif(orders_before, 0) AS order_ratio
FROM spans
LEFT JOIN order_events
    ON epoch_us(order_ts) >= began - lasted AND epoch_us(order_ts) < began + lasted
GROUP BY incident_id, service_name
