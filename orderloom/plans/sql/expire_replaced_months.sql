-- Each month's winning rows after every delivery. A version lasts from one change of them to the next.
-- uses: usable_rows
WITH arrivals AS (
    SELECT file_name, date_trunc('quarter', modified_at)::DATE AS arrival FROM export_files
), deliveries AS (
    SELECT DISTINCT arrival AS delivery FROM arrivals
), contents AS (
    SELECT delivery, order_month, list(row_id ORDER BY row_id) AS winners
    FROM (
        SELECT delivery, order_month, row_id
        FROM usable_rows JOIN arrivals ON file_name = source_file JOIN deliveries ON arrival <= delivery
        QUALIFY load_position = max(load_position) OVER (PARTITION BY delivery, order_id, product_name, variant)
    )
    GROUP BY delivery, order_month
), changes AS (
    FROM (FROM deliveries, (SELECT DISTINCT order_month FROM contents)) LEFT JOIN contents USING (delivery, order_month)
    QUALIFY winners IS DISTINCT FROM lag(winners) OVER (PARTITION BY order_month ORDER BY delivery)
)
SELECT order_month, delivery AS written_by, len(winners) AS line_count,
    lead(delivery) OVER (PARTITION BY order_month ORDER BY delivery) AS replaced_by,
    CASE WHEN replaced_by IS NULL THEN 'current'
        WHEN year(replaced_by) = year(delivery) THEN 'removed' ELSE 'listed' END AS state
FROM changes
QUALIFY winners IS NOT NULL
