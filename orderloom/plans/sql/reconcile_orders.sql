-- uses: merged_lines
WITH latest_files AS (
    SELECT order_id, first(source_file ORDER BY modified_at DESC, source_file DESC) AS source_file
    FROM usable_rows JOIN export_files ON file_name = source_file GROUP BY order_id
), latest_lines AS (
    FROM usable_rows JOIN latest_files USING (order_id, source_file)
    QUALIFY load_position = max(load_position) OVER (PARTITION BY order_id, product_name, variant)
), views AS (
    SELECT order_id, is_latest, first(order_month ORDER BY load_position) AS order_month,
        bool_or(state = 'sale') AS sale,
        coalesce(first(order_total ORDER BY load_position) FILTER (state = 'sale'), 0)::DECIMAL(18, 2) AS rev
    FROM (
        SELECT *, false AS is_latest FROM merged_lines UNION ALL BY NAME SELECT *, true AS is_latest FROM latest_lines
    )
    GROUP BY order_id, is_latest
), leftovers AS (
    SELECT order_id, count(*) AS lines FROM (
        SELECT order_id, product_name, variant FROM merged_lines
        EXCEPT SELECT order_id, product_name, variant FROM latest_lines
    ) GROUP BY order_id
)
SELECT order_id, merged.order_month, source_file AS latest_file, coalesce(lines, 0) AS leftover_lines,
    merged.sale AS merged_sale, latest.sale AS latest_sale, merged.rev AS merged_rev, latest.rev AS latest_rev,
    (merged.rev - latest.rev)::DECIMAL(18, 2) AS rev_gap
FROM latest_files
    JOIN (FROM views WHERE NOT is_latest) merged USING (order_id)
    JOIN (FROM views WHERE is_latest) latest USING (order_id)
    LEFT JOIN leftovers USING (order_id)
WHERE leftover_lines > 0 OR merged_sale <> latest_sale OR rev_gap <> 0
