-- uses: sale_orders, report_clock
WITH week AS (
    SELECT greatest(date_trunc('week', report_day), report_month)::TIMESTAMP AS opens, eod + INTERVAL 1 DAY AS closes,
        isodow(report_day)::INT AS weekdays
    FROM report_clock
), periods (period, window_start, window_end) AS (
    SELECT 'this_week', opens, closes FROM week
    UNION ALL SELECT 'last_week', opens - INTERVAL 7 DAYS, opens + to_days(weekdays - 7) FROM week
    UNION ALL SELECT 'last_year', opens - INTERVAL 1 YEAR, closes - INTERVAL 1 YEAR FROM week
)
SELECT period, window_start, window_end, coalesce(trunc(sum(order_total)), 0)::BIGINT AS rev,
    count(order_id) AS orders, coalesce(trunc(avg(order_total)), 0)::BIGINT AS aov
FROM periods LEFT JOIN sale_orders ON order_ts >= window_start AND order_ts < window_end
GROUP BY ALL
