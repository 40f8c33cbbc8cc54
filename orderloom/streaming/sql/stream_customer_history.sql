-- uses: sale_orders
SELECT customer_id, first_order_ts, list(order_ts ORDER BY order_ts)[2] AS second_order_ts,
    max(order_ts) AS last_order_ts, count(*) AS orders, trunc(sum(order_total))::BIGINT AS rev
FROM sale_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id, first_order_ts
