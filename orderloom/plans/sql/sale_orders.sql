-- The first sale line of every order, with the first order of its customer.
-- uses: sale_lines
WITH headers AS (
    SELECT *, count(*) OVER whole_order AS line_count, count(product_name) OVER whole_order AS product_lines
    FROM sale_lines
    WINDOW whole_order AS (PARTITION BY order_id)
    QUALIFY load_position = min(load_position) OVER whole_order
)
SELECT *, CASE WHEN customer_id IS NOT NULL THEN min(order_ts) OVER (PARTITION BY customer_id) END AS first_order_ts
FROM headers
