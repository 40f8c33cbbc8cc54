-- uses: day_revenue
SELECT order_day, order_month, (isodow(order_day) - 1)::INT AS weekday, trunc(total)::BIGINT AS rev, orders,
    (sum(trunc(total)) OVER (PARTITION BY order_month ORDER BY order_day))::BIGINT AS cumulative_rev
FROM day_revenue
