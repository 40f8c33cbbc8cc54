-- uses: month_orders
SELECT member_level, count(DISTINCT customer_id) AS customers, count(*) AS orders,
    trunc(sum(order_total))::BIGINT AS rev, trunc(avg(order_total))::BIGINT AS aov
FROM month_orders WHERE member_level IS NOT NULL
GROUP BY ALL
