-- uses: merged_lines
SELECT newest_line_ts::DATE AS report_day, report_day + INTERVAL 86399 SECONDS AS eod,
    date_trunc('month', report_day)::DATE AS report_month, day(report_day)::INT AS days_elapsed,
    day(last_day(report_day))::INT AS days_in_month, newest_line_ts, coalesce(sale_ts, eod) AS newest_sale_ts
FROM (SELECT max(order_ts) AS newest_line_ts, max(order_ts) FILTER (state = 'sale') AS sale_ts FROM merged_lines)
WHERE newest_line_ts IS NOT NULL
