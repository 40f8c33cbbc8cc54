-- uses: order_sources, month_revenue
SELECT order_month, source_label,
    row_number() OVER (PARTITION BY order_month ORDER BY sum(order_total) DESC, source_label)::INT AS ranking,
    count(*) AS orders, count(DISTINCT customer_id) AS customers, trunc(sum(order_total))::BIGINT AS rev,
    coalesce(round_even(1000 * trunc(sum(order_total)) / nullif(month_revenue.rev, 0), 0) / 10, 0) AS rev_pct,
    trunc(avg(order_total))::BIGINT AS aov,
    count(DISTINCT customer_id) FILTER (first_order_ts >= order_month) AS new_customers,
    coalesce(round_even(1000 * new_customers / nullif(customers, 0), 0) / 10, 0) AS new_pct
FROM sale_orders JOIN order_sources USING (order_id, order_month, order_total) JOIN month_revenue USING (order_month)
GROUP BY order_month, source_label, month_revenue.rev
