-- uses: sale_orders, report_clock
WITH periods (period, window_start, window_end) AS (
    SELECT 'last_24h', newest_line_ts - INTERVAL 1 DAY, newest_line_ts FROM report_clock
    UNION ALL
    SELECT 'last_year', newest_line_ts - INTERVAL 1 DAY - INTERVAL 1 YEAR, newest_line_ts - INTERVAL 1 YEAR
    FROM report_clock
)
SELECT period, window_start, window_end, coalesce(trunc(sum(order_total)), 0)::BIGINT AS rev, count(order_id) AS orders
FROM periods LEFT JOIN sale_orders ON order_ts >= window_start AND order_ts < window_end
GROUP BY ALL
