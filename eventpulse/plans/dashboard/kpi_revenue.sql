SELECT TIMESTAMPTZ '2025-03-09 23:55:00+00' AS threshold,
       sum(total_revenue) FILTER (window_end > '2025-03-09 23:55:00+00') AS raw_sum,
       coalesce(raw_sum, 0) AS current_revenue,
       if(isfinite(current_revenue), format('${:,.2f}', current_revenue), NULL) AS revenue_text
FROM {{closed_order_windows}}
