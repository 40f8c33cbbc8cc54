-- uses: sale_orders, agent_campaigns, reorder_deductions
SELECT order_id, campaign, order_ts, customer_id, order_total, coalesce(deduction, 0) AS deduction,
    (order_total - coalesce(deduction, 0))::DECIMAL(18, 2) AS agent_revenue
FROM sale_orders JOIN agent_campaigns USING (campaign) LEFT JOIN reorder_deductions USING (order_id)
