-- The exact revenue of the report month, of its last days and of the month before.
-- uses: report_clock, sale_orders
SELECT days_elapsed, days_in_month, least(7, days_elapsed) AS pace_days,
    coalesce(sum(order_total) FILTER (order_month = report_month), 0) AS so_far,
    coalesce(sum(order_total) FILTER (order_ts::DATE > report_day - least(7, days_elapsed)), 0) AS recent,
    trunc(sum(order_total) FILTER (order_month = report_month - INTERVAL 1 MONTH)) AS last_month
FROM report_clock LEFT JOIN sale_orders ON true
GROUP BY days_elapsed, days_in_month
