-- uses: month_orders, order_geography
SELECT row_number() OVER (ORDER BY sum(order_total) DESC, clean_city)::INT AS ranking, clean_city,
    count(DISTINCT customer_id) AS customers, count(*) AS orders, trunc(sum(order_total))::BIGINT AS rev,
    trunc(avg(order_total))::BIGINT AS aov
FROM month_orders JOIN order_geography USING (order_id)
GROUP BY clean_city
QUALIFY ranking <= 10
