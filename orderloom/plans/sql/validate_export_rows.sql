-- uses: typed_rows
SELECT row_id, source_file, order_id, order_ts, member_since, order_total, line_price, quantity, zeroed_numbers,
    CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN order_ts IS NULL THEN 'bad_date' ELSE 'ok' END AS verdict
FROM typed_rows
