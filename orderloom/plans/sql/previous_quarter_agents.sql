-- uses: agent_orders
SELECT date_trunc('quarter', order_ts)::DATE AS quarter_start,
    row_number() OVER (ORDER BY sum(agent_revenue) DESC, campaign)::INT AS ranking, campaign,
    trunc(sum(agent_revenue))::BIGINT AS rev, count(*) AS orders, count(DISTINCT month(order_ts))::INT AS active_months
FROM agent_orders
WHERE quarter_start = (SELECT date_trunc('quarter', max(order_ts)) - INTERVAL 3 MONTHS FROM sale_lines)
GROUP BY quarter_start, campaign
QUALIFY ranking <= 10
