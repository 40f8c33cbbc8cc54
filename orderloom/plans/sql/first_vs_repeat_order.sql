-- uses: sale_orders
SELECT order_kind, count(order_total) AS orders, coalesce(trunc(avg(order_total)), 0)::BIGINT AS aov,
    coalesce(trunc(median(order_total * 100) / 100), 0)::BIGINT AS median_order
FROM (SELECT unnest(['first', 'repeat']) AS order_kind)
LEFT JOIN (
    SELECT order_total,
        if(row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) = 1, 'first', 'repeat')
            AS order_kind
    FROM sale_orders WHERE customer_id IS NOT NULL
) USING (order_kind)
GROUP BY ALL
