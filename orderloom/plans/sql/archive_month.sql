-- uses: report_clock
WITH missing AS (
    SELECT (report_month - to_months(unnest([1, 2])))::DATE FROM report_clock
    EXCEPT SELECT order_month FROM archived_lines
)
SELECT order_month, order_id, product_name, variant, order_ts, order_status, payment_status, order_total,
    line_price, quantity, customer_id, campaign
FROM (FROM archived_lines UNION ALL BY NAME FROM merged_lines WHERE order_month IN (FROM missing))
