-- uses: valid_orders
SELECT * EXCLUDE (line_count) FROM valid_orders
