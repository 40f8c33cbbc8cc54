-- Exact revenue of every day of the months with orders.
-- uses: month_revenue
SELECT days.order_month, order_day, coalesce(sum(order_total), 0) AS total, count(order_id) AS orders
FROM (SELECT order_month, order_month + unnest(range(day(last_day(order_month))))::INT AS order_day
FROM month_revenue) days
LEFT JOIN sale_orders ON order_ts::DATE = order_day
GROUP BY ALL
