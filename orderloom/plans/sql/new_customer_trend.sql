-- uses: customer_month_status, report_clock
SELECT order_month, count(customer_id) AS customers, count(*) FILTER (is_new) AS new_customers,
    customers - new_customers AS returning_customers,
    coalesce(round_even(1000 * new_customers / nullif(customers, 0), 0) / 10, 0) AS new_pct,
    coalesce(round_even(1000 * returning_customers / nullif(customers, 0), 0) / 10, 0) AS returning_pct
FROM (SELECT (report_month - to_months(unnest(range(6))::INT))::DATE AS order_month FROM report_clock)
LEFT JOIN customer_month_status USING (order_month)
GROUP BY order_month
