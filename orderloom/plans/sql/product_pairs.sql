-- uses: merchandise_lines, report_clock
WITH items AS (
    SELECT DISTINCT order_id, product_name
    FROM merchandise_lines JOIN report_clock ON order_ts >= report_month
    WHERE order_id IN (
        SELECT order_id FROM sale_lines JOIN report_clock ON order_month = report_month
        GROUP BY order_id HAVING sum(quantity) > 1
    )
)
SELECT row_number() OVER (ORDER BY count(*) DESC, a.product_name, b.product_name)::INT AS ranking,
    a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name
QUALIFY ranking <= 5
