-- One row per order and real product, with the number of baskets that hold the product.
-- uses: merchandise_lines
SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets
FROM (SELECT DISTINCT order_id, product_name FROM merchandise_lines)
