-- uses: agent_scorecard, time_slots
SELECT order_month, campaign, axis, slot,
    count(*) FILTER (slot = if(axis = 'hour', hour(order_ts), isodow(order_ts) - 1)) AS orders,
    row_number() OVER (PARTITION BY order_month, campaign, axis ORDER BY orders DESC, slot) = 1 AS is_peak
FROM time_slots, sale_orders
JOIN (SELECT order_month, campaign FROM agent_scorecard WHERE ranking <= 12) USING (order_month, campaign)
GROUP BY order_month, campaign, axis, slot
