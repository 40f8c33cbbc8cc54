-- uses: report_clock
WITH fresh AS (
    SELECT * EXCLUDE (source_file, load_position) FROM merged_lines
    WHERE order_month = (SELECT report_month - INTERVAL 1 MONTH FROM report_clock)
), retired_names AS (
    SELECT DISTINCT strftime(order_month, '(?s)export_%Y%m.*_to_%Y%m.*\.xlsx|history_%Y-%m_orders\.csv') AS pattern
    FROM fresh
), versions AS (
    SELECT *, if(suffix(source_file, '.csv'), 0, 2) AS tier FROM usable_rows
    WHERE NOT EXISTS (FROM retired_names WHERE regexp_full_match(source_file, pattern))
    UNION ALL BY NAME SELECT *, 1 AS tier FROM fresh
    UNION ALL BY NAME SELECT *, 1 AS tier FROM archived_lines WHERE order_month NOT IN (SELECT order_month FROM fresh)
), winners AS (
    FROM versions
    QUALIFY 1 = row_number()
        OVER (PARTITION BY order_id, product_name, variant ORDER BY tier DESC, load_position DESC, order_month DESC)
)
SELECT order_id, product_name, variant, order_ts, order_status, payment_status,
    coalesce(order_total, 0) AS order_total, coalesce(line_price, 0) AS line_price, coalesce(quantity, 0) AS quantity,
    customer_id, campaign, source_file, date_trunc('month', order_ts)::DATE AS order_month
FROM winners
