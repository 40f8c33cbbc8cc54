-- uses: banded_orders, month_revenue
SELECT bands.order_month, bands.band, count(order_id) AS histogram_orders, count(*) FILTER (order_total >= 0) AS orders,
    coalesce(trunc(sum(order_total) FILTER (order_total >= 0)), 0)::BIGINT AS rev,
    coalesce(trunc(avg(order_total) FILTER (order_total >= 0)), 0)::BIGINT AS aov,
    count(DISTINCT customer_id) FILTER (order_total >= 0) AS customers
FROM (SELECT order_month, unnest([1, 2, 3, 4, 5]) AS band FROM month_revenue) bands
LEFT JOIN banded_orders sold ON sold.order_month = bands.order_month AND greatest(sold.band, 1) = bands.band
GROUP BY ALL
