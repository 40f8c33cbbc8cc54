-- uses: month_orders, targets_in_force
WITH figures AS (
    SELECT coalesce(trunc(sum(order_total)), 0)::BIGINT AS rev, count(*) AS orders,
        coalesce(trunc(sum(order_total) / count(*)), 0)::BIGINT AS aov,
        coalesce(trunc(median(order_total * 100) / 100), 0)::BIGINT AS median_order,
        count(DISTINCT customer_id) FILTER (first_order_ts >= order_month) AS new_customers,
        count(DISTINCT customer_id) FILTER (first_order_ts < order_month) AS returning_customers
    FROM month_orders
)
SELECT report_day, target, figures.rev, figures.orders, aov, median_order,
    round_even(1000 * figures.rev / nullif(target, 0), 0) / 10 AS achievement_pct, new_customers, returning_customers,
    coalesce(last_year.rev, 0) AS last_year_rev
FROM figures, report_clock
JOIN targets_in_force ON order_month = report_month
LEFT JOIN month_revenue last_year ON last_year.order_month = report_month - INTERVAL 1 YEAR
