-- uses: month_revenue, report_clock
SELECT month_revenue.*
FROM month_revenue JOIN report_clock ON order_month < report_month
WHERE year(order_month) = year(report_month) OR order_month = report_month - INTERVAL 1 MONTH
