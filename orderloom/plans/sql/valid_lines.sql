-- uses: sale_lines
SELECT order_id, product_name, variant, order_ts, order_status, payment_status, order_total, line_price, quantity,
    customer_id, campaign, source_file, row_id
FROM sale_lines
