WITH windows AS (
    SELECT 'Orders (/5min)' AS label, window_end, orders_count::DOUBLE AS amount
    FROM {{order_windows_stream}}
    UNION ALL SELECT 'Revenue (/5min)', window_end, total_revenue FROM {{order_windows_stream}}
    UNION ALL SELECT 'Errors (/5min)', window_end, error_count FROM {{error_windows_stream}}
), shown AS (
    SELECT label, TIMESTAMPTZ '2025-03-10 06:00:00+00' + to_minutes(unnest([0, 10])) AS moment
    FROM unnest(['Orders (/5min)', 'Revenue (/5min)', 'Errors (/5min)']) AS listed(label)
), readings AS (
    SELECT label, moment, moment - INTERVAL 5 MINUTE AS since, max(window_end) AS newest,
           sum(amount) FILTER (window_end > moment - INTERVAL 5 MINUTE) AS total,
           if(label LIKE 'Revenue%', '{:,.2f}', '{:.0f}') AS style
    FROM shown LEFT JOIN windows USING (label)
    GROUP BY label, moment
)
SELECT moment::TIMESTAMP || ' UTC' AS last_updated,
       label,
       if(label LIKE 'Revenue%', '$', '') || format(style, coalesce(total, 0)) AS value_text,
       format('Raw Sum: {} | Latest Win End: {} | Threshold: >{}',
              coalesce(format(style, total), 'NULL'),
              coalesce(newest::TIMESTAMP::VARCHAR, 'N/A'),
              since::TIMESTAMP::VARCHAR) AS caption
FROM readings
