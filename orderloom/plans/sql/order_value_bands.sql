-- uses: month_orders
SELECT band, count(order_id) AS orders,
    coalesce(round_even(1000 * count(order_id) / nullif(everything, 0), 0) / 10, 0) AS order_pct,
    coalesce(trunc(middle), 0)::BIGINT AS median_order
FROM (
    SELECT unnest(['low', 'middle', 'high']) AS band, count(*) AS everything, median(order_total * 100) / 100 AS middle
    FROM month_orders
)
LEFT JOIN month_orders ON band = CASE WHEN order_total < 3000 THEN 'low' WHEN order_total > 10000 THEN 'high'
    ELSE 'middle' END
GROUP BY band, everything, middle
