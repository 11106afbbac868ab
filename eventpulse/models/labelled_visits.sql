-- The held-out examples of the purchase model.
SELECT user_id, session_start, EXISTS (
    FROM order_events
    WHERE order_events.user_id = visits.user_id
      AND order_ts BETWEEN session_start AND session_end + INTERVAL 5 MINUTE
) AS label
FROM {{click_sessions}} AS visits
WHERE session_start >= TIMESTAMPTZ '2025-03-08 00:00:00+00'
