-- uses: report_clock
WITH fresh AS (
    FROM merged_lines WHERE order_month IN (SELECT (report_month - to_months(unnest([1, 2])))::DATE FROM report_clock)
)
SELECT order_month, order_id, product_name, variant, order_ts, order_status, payment_status, order_total,
    line_price, quantity, customer_id, campaign
FROM (FROM fresh UNION ALL BY NAME FROM archived_lines WHERE order_month NOT IN (SELECT order_month FROM fresh))
