-- uses: customer_month_status, report_clock
SELECT shown AS order_month, count(earlier.customer_id) AS previous_customers,
    count(earlier.customer_id) - count(later.customer_id) AS churned
FROM (SELECT (report_month - to_months(unnest([0, 1, 2])))::DATE AS shown FROM report_clock)
LEFT JOIN customer_month_status earlier ON earlier.order_month = shown - INTERVAL 1 MONTH
LEFT JOIN customer_month_status later ON later.order_month = shown AND later.customer_id = earlier.customer_id
GROUP BY shown
