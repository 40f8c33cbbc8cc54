-- uses: agent_orders
SELECT order_month, campaign,
    row_number() OVER (PARTITION BY order_month ORDER BY sum(agent_revenue) DESC, campaign)::INT AS ranking,
    trunc(sum(agent_revenue))::BIGINT AS rev, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (first_order_ts >= order_month) AS new_customers,
    trunc(avg(agent_revenue))::BIGINT AS aov, trunc(max(agent_revenue))::BIGINT AS max_order,
    trunc(min(agent_revenue))::BIGINT AS min_order, trunc(median(agent_revenue * 100) / 100)::BIGINT AS median_order,
    count(*) FILTER (agent_revenue >= 15000) AS high_orders,
    round_even(1000 * high_orders / orders, 0) / 10 AS high_pct,
    round_even(100 * sum(product_lines) / orders, 0) / 100 AS mean_lines,
    count(*) FILTER (product_lines = 1) AS single_line_orders, count(*) FILTER (product_lines > 1) AS multi_line_orders,
    round_even(100 * orders / (max(hour(order_ts)) - min(hour(order_ts)) + 1), 0) / 100 AS efficiency
FROM sale_orders JOIN (SELECT order_id, agent_revenue FROM agent_orders) USING (order_id)
GROUP BY order_month, campaign
