-- uses: order_geography
SELECT order_month, city, town,
    row_number() OVER (
        PARTITION BY order_month, if(town IS NULL, NULL, city) ORDER BY sum(order_total) DESC, city, town
    )::INT AS ranking,
    count(*) AS orders, count(DISTINCT customer_id) AS customers, trunc(sum(order_total))::BIGINT AS rev,
    trunc(avg(order_total))::BIGINT AS aov
FROM sale_orders JOIN order_geography USING (order_id)
WHERE trim(city, (FROM white_space)) <> ''
GROUP BY order_month, city, ROLLUP (town)
HAVING grouping(town) = 1 OR town IS NOT NULL
