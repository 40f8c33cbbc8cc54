-- uses: month_revenue, report_clock
SELECT order_month, coalesce(rev, 0) AS rev, order_month = report_month AS is_current
FROM (
    SELECT report_month, (make_date(year(report_day) - 1, 1, 1) + to_months(unnest(range(24))::INT))::DATE
        AS order_month
    FROM report_clock
)
LEFT JOIN month_revenue USING (order_month)
