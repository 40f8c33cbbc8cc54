-- A month is rebuilt if the newest export changes one of its lines, or the sums of an order whose header lies in it.
-- uses: usable_rows, month_summary
WITH lines AS (
    FROM usable_rows, (VALUES (false), (true)) AS moments (with_newest)
    WHERE with_newest OR source_file IS DISTINCT FROM (
        SELECT first(file_name ORDER BY modified_at DESC, file_name DESC) FROM export_files
    )
    QUALIFY load_position = max(load_position) OVER (PARTITION BY with_newest, order_id, product_name, variant)
), order_sums AS (
    SELECT arg_min(order_month, load_position) AS order_month,
        (min(load_position), count(*), count(product_name), min(order_ts), max(order_ts)) AS sums
    FROM lines WHERE state = 'sale' GROUP BY with_newest, order_id
), changed AS (
    SELECT order_month FROM lines GROUP BY order_month, load_position HAVING count(*) = 1
    UNION SELECT order_month FROM order_sums GROUP BY order_month, sums HAVING count(*) = 1
)
SELECT * EXCLUDE (days_in_month, target, achievement_pct), order_month IN (FROM changed) AS rebuilt FROM month_summary
