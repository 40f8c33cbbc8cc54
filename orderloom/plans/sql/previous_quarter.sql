-- uses: month_revenue, agent_orders
WITH opening AS (
    SELECT date_trunc('quarter', max(order_ts)) - INTERVAL 3 MONTHS AS opens FROM sale_lines HAVING count(*) > 0
), months AS (
    SELECT order_month, coalesce(rev, 0) AS rev, coalesce(orders, 0) AS orders
    FROM (SELECT (opens + to_months(unnest([0, 1, 2])))::DATE AS order_month FROM opening)
    LEFT JOIN month_revenue USING (order_month)
), total AS (
    SELECT sum(rev)::BIGINT AS rev, sum(orders)::BIGINT AS orders FROM months HAVING count(*) > 0
), mix AS (
    SELECT count(DISTINCT customer_id) FILTER (first_order_ts >= opens) AS new_customers,
        count(DISTINCT customer_id) FILTER (first_order_ts < opens) AS returning_customers,
        coalesce(round_even(1000 * new_customers / nullif(count(DISTINCT customer_id), 0), 0) / 10, 0) AS new_pct
    FROM sale_orders JOIN opening ON date_trunc('quarter', order_ts) = opens
), best AS (
    SELECT campaign AS top_agent, trunc(sum(agent_revenue))::BIGINT AS top_agent_rev
    FROM agent_orders JOIN opening ON date_trunc('quarter', order_ts) = opens
    GROUP BY campaign ORDER BY sum(agent_revenue) DESC, campaign LIMIT 1
)
FROM months UNION ALL BY NAME FROM total JOIN mix ON true LEFT JOIN best ON true
