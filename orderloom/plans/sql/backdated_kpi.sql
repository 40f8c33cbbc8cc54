-- uses: sale_lines, target_rules
WITH orders AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS first_month
    FROM (
        FROM sale_lines WHERE order_ts::DATE <= DATE '2026-03-15'
        QUALIFY load_position = min(load_position) OVER (PARTITION BY order_id)
    )
), goal AS (
    SELECT arg_min(amount, precedence) AS target
    FROM target_rules WHERE file_name = 'plan.json' AND coalesce(plan_month, '2026-03') = '2026-03'
), figures AS (
    SELECT coalesce(trunc(sum(order_total)), 0)::BIGINT AS rev, count(*) AS orders,
        coalesce(trunc(sum(order_total) / count(*)), 0)::BIGINT AS aov,
        coalesce(trunc(median(order_total * 100) / 100), 0)::BIGINT AS median_order,
        count(DISTINCT customer_id) FILTER (first_month = order_month) AS new_customers,
        count(DISTINCT customer_id) FILTER (first_month < order_month) AS returning_customers
    FROM orders WHERE order_month = DATE '2026-03-01'
)
SELECT DATE '2026-03-15' AS report_day, target, rev, figures.orders, aov, median_order,
    round_even(1000 * rev / nullif(target, 0), 0) / 10 AS achievement_pct, new_customers, returning_customers,
    (SELECT coalesce(trunc(sum(order_total)), 0)::BIGINT FROM orders WHERE order_month = DATE '2025-03-01')
        AS last_year_rev
FROM figures, goal
