-- Every month's customers by exact revenue.
-- uses: sale_orders
SELECT order_month, customer_id, sum(order_total) AS spend, count(*) AS orders,
    first(customer_name ORDER BY load_position) AS customer_name,
    row_number() OVER (PARTITION BY order_month ORDER BY spend DESC, customer_id)::INT AS ranking
FROM sale_orders WHERE customer_id IS NOT NULL
GROUP BY order_month, customer_id
