-- uses: validate_export_rows, sale_orders, reorder_deductions
WITH files AS (
    SELECT file_name AS source_file FROM export_files UNION SELECT source_file FROM export_lines UNION SELECT NULL
), read_rows AS (
    SELECT source_file AS name, count(*) AS raw_rows, count(*) FILTER (verdict <> 'ok') AS dropped_rows
    FROM validate_export_rows GROUP BY ROLLUP (source_file)
), won AS (
    SELECT source_file AS name, count(*) AS line_count, count(DISTINCT order_id) AS all_orders,
        count(*) FILTER (trim(coalesce(payment_status, ''), (FROM white_space)) = '') AS blank_payment_lines
    FROM merged_lines GROUP BY ROLLUP (source_file)
), sold AS (
    SELECT source_file AS name, count(*) AS orders, count(DISTINCT customer_id) AS customers,
        min(order_ts) AS first_sale_ts, max(order_ts) AS last_sale_ts
    FROM sale_orders GROUP BY ROLLUP (source_file)
)
SELECT source_file, coalesce(raw_rows, 0) AS raw_rows, coalesce(dropped_rows, 0) AS dropped_rows,
    coalesce(line_count, 0) AS line_count, coalesce(all_orders, 0) AS all_orders,
    coalesce(blank_payment_lines, 0) AS blank_payment_lines, coalesce(orders, 0) AS sale_orders,
    coalesce(customers, 0) AS customers, first_sale_ts, last_sale_ts,
    if(source_file IS NULL, (SELECT count(*) FROM reorder_deductions), NULL) AS adjusted_orders,
    if(source_file IS NULL, (SELECT coalesce(sum(deduction), 0)::BIGINT FROM reorder_deductions), NULL) AS deducted
FROM files
LEFT JOIN read_rows ON source_file IS NOT DISTINCT FROM read_rows.name
LEFT JOIN won ON source_file IS NOT DISTINCT FROM won.name
LEFT JOIN sold ON source_file IS NOT DISTINCT FROM sold.name
