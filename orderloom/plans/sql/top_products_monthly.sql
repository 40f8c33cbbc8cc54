-- uses: sale_lines
WITH products AS (
    SELECT order_month, product_name, sum(line_price) AS earned, count(DISTINCT order_id) AS orders,
        if(sum(quantity) > 1000, orders, sum(quantity)) AS sold, unnest(['revenue', 'units']) AS ranked_by
    FROM sale_lines WHERE product_name IS NOT NULL
    GROUP BY order_month, product_name
)
SELECT order_month, ranked_by,
    row_number() OVER (
        PARTITION BY order_month, ranked_by ORDER BY if(ranked_by = 'units', sold, earned) DESC, product_name
    )::INT AS ranking,
    product_name[:35] AS short_name, trunc(earned)::BIGINT AS rev, trunc(sold)::BIGINT AS units, orders,
    coalesce((100 * earned)::BIGINT // nullif(100 * sold, 0)::BIGINT, 0) AS unit_price
FROM products
QUALIFY ranking <= 15
