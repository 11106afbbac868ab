-- A dashboard refresh at the end of the recorded topics, with the exact number of users.
WITH sales AS {{order_windows_stream}}, failures AS {{error_windows_stream}}
SELECT TIMESTAMPTZ '2025-03-10 05:55:00+00' AS threshold,
       (SELECT coalesce(sum(orders_count), 0)::BIGINT FROM sales WHERE window_end > threshold)
           AS current_orders,
       (SELECT coalesce(sum(total_revenue), 0) FROM sales WHERE window_end > threshold)
           AS current_revenue,
       (SELECT coalesce(arg_max(active_users, window_end), 0) FROM {{exact_closed_user_windows}})
           AS current_users,
       (SELECT coalesce(sum(error_count), 0)::BIGINT FROM failures WHERE window_end > threshold)
           AS current_errors,
       (SELECT max(window_end) FROM sales) AS latest_order_window,
       (SELECT max(window_end) FROM failures) AS latest_error_window,
       (SELECT count(total_revenue) FROM sales WHERE window_start >= '2025-03-10 05:30:00+00')
           AS trend_rows,
       (SELECT least(count(*), 5) FROM {{fatal_alerts_without_ids}}
        WHERE alert_timestamp >= '2025-03-10 05:50:00+00') AS alert_rows,
       (SELECT least(count(*), 10) FROM order_messages) AS order_rows,
       (SELECT least(count(*), 10) FROM error_messages) AS error_rows
