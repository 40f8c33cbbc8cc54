-- uses: sale_orders
SELECT order_month, customer_id, first_order_ts, first_order_ts >= order_month AS is_new, count(*) AS orders,
    trunc(sum(order_total))::BIGINT AS rev
FROM sale_orders WHERE customer_id IS NOT NULL
GROUP BY ALL
