-- The last version of every line.
-- uses: usable_rows
SELECT * FROM usable_rows
QUALIFY load_position = max(load_position) OVER (PARTITION BY order_id, product_name, variant)
