-- uses: targets_in_force
SELECT order_month, day(last_day(order_month))::INT AS days_in_month, trunc(sum(order_total))::BIGINT AS rev,
    count(*) AS orders, trunc(sum(order_total) / count(*))::BIGINT AS aov, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (first_order_ts >= order_month) AS new_customers,
    customers - new_customers AS returning_customers,
    coalesce(round_even(1000 * new_customers / nullif(customers, 0), 0) / 10, 0) AS new_pct,
    coalesce(round_even(100 * orders / nullif(customers, 0), 0) / 100, 0) AS orders_per_customer,
    coalesce(trunc(avg(order_total) FILTER (first_order_ts >= order_month)), 0)::BIGINT AS new_aov,
    coalesce(trunc(avg(order_total) FILTER (first_order_ts < order_month)), 0)::BIGINT AS returning_aov,
    target, round_even(1000 * rev / nullif(target, 0), 0) / 10 AS achievement_pct
FROM sale_orders JOIN targets_in_force USING (order_month)
GROUP BY order_month, target
