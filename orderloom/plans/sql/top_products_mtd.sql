-- uses: sale_lines, report_clock
WITH products AS (
    SELECT product_name, sum(line_price::DECIMAL(36, 2) * quantity) AS earned,
        if(sum(quantity) > 1000, count(DISTINCT order_id), sum(quantity)) AS sold,
        unnest(['revenue', 'units']) AS ranked_by
    FROM sale_lines JOIN report_clock ON order_month = report_month
    WHERE product_name IS NOT NULL
    GROUP BY product_name
)
SELECT ranked_by,
    row_number() OVER (PARTITION BY ranked_by ORDER BY if(ranked_by = 'units', sold, earned) DESC, product_name)::INT
        AS ranking,
    product_name, trunc(earned)::BIGINT AS rev, trunc(sold)::BIGINT AS units,
    ((10000 * earned)::HUGEINT // (10000 * if(sold = 0, 1, sold))::HUGEINT)::BIGINT AS unit_price
FROM products
QUALIFY ranking <= 10
