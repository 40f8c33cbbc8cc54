-- uses: rfm_grid, unpaid_orders, product_pairs
SELECT 'churn_risk' AS topic, 1 AS ranking, sum(customers)::BIGINT AS item_count, sum(monetary)::BIGINT AS amount
FROM rfm_grid WHERE recency_class = 2 AND value_class > 0
UNION ALL BY NAME
SELECT 'unpaid' AS topic, 1 AS ranking, count(*) AS item_count, coalesce(sum(amount), 0)::BIGINT AS amount,
    coalesce(max(days_waiting), 0) AS max_days
FROM unpaid_orders
UNION ALL BY NAME
SELECT 'cross_sell' AS topic, ranking, orders AS item_count, product_a, product_b FROM product_pairs WHERE ranking <= 3
