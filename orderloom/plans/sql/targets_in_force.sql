-- The target of every month with orders, and of the report month, under the current plan.
-- uses: target_rules, month_revenue, report_clock
SELECT order_month, arg_min(amount, precedence) AS target
FROM (SELECT order_month FROM month_revenue UNION SELECT report_month FROM report_clock)
JOIN target_rules ON plan_month IS NULL OR plan_month = strftime(order_month, '%Y-%m')
WHERE file_name = 'plan.json'
GROUP BY ALL
