-- uses: order_sources
SELECT order_ts::DATE AS order_day, source_label, count(*) AS orders, trunc(sum(order_total))::BIGINT AS rev
FROM sale_orders JOIN order_sources USING (order_id, order_total)
GROUP BY ALL
