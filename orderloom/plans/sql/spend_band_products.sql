-- uses: banded_orders
SELECT order_month, band,
    row_number() OVER (PARTITION BY order_month, band ORDER BY sum(line_price) DESC, product_name)::INT AS ranking,
    product_name[:45] AS short_name, trunc(sum(line_price))::BIGINT AS rev, trunc(sum(quantity))::BIGINT AS units,
    count(DISTINCT order_id) AS orders
FROM (SELECT order_id, order_month, band FROM banded_orders WHERE band > 0)
JOIN (SELECT * EXCLUDE (order_month) FROM sale_lines WHERE product_name IS NOT NULL) USING (order_id)
GROUP BY order_month, band, product_name
QUALIFY ranking <= 25
