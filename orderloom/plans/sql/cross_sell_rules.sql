-- uses: basket_items
SELECT a.product_name,
    row_number() OVER (PARTITION BY a.product_name ORDER BY count(*) DESC, b.product_name)::INT AS ranking,
    b.product_name AS add_on, count(*) AS together, together / a.baskets AS confidence,
    confidence / (b.baskets / (SELECT count(DISTINCT order_id) FROM basket_items)) AS lift
FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.product_name <> b.product_name
GROUP BY a.product_name, b.product_name, a.baskets, b.baskets
HAVING together >= 5
QUALIFY ranking <= 5
