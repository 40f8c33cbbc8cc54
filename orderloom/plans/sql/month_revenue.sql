-- Revenue of every month with orders.
-- uses: sale_orders
SELECT order_month, trunc(sum(order_total))::BIGINT AS rev, count(*) AS orders FROM sale_orders GROUP BY ALL
