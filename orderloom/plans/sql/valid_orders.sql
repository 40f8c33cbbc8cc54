-- uses: sale_orders
SELECT order_id, order_ts, order_month, order_total, customer_id, customer_name, member_level, campaign,
    order_source, city, full_address, source_file, row_id, line_count
FROM sale_orders
