-- uses: sale_orders, time_slots
SELECT order_month, axis, slot, count(*) FILTER (inside) AS orders,
    trunc(sum(if(inside, order_total, 0)))::BIGINT AS rev
FROM (SELECT *, slot = if(axis = 'hour', hour(order_ts), isodow(order_ts) - 1) AS inside FROM sale_orders, time_slots)
GROUP BY ALL
