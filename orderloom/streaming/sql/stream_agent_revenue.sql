-- uses: agent_orders
SELECT date_trunc('month', order_ts)::DATE AS order_month, campaign, count(*) AS orders,
    count(*) FILTER (deduction > 0) AS adjusted_orders, sum(deduction)::BIGINT AS deducted,
    trunc(sum(agent_revenue))::BIGINT AS rev
FROM agent_orders
GROUP BY ALL
