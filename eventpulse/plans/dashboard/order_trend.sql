SELECT row_number() OVER (ORDER BY window_start)::INT AS position, *
FROM {{closed_order_windows}}
WHERE window_start >= TIMESTAMPTZ '2025-03-09 23:30:00+00' AND total_revenue IS NOT NULL
