-- uses: merged_lines, report_clock
SELECT order_id, product_name, variant, order_ts, order_status, payment_status, order_total, line_price, quantity,
    customer_id, campaign, order_month
FROM merged_lines
WHERE order_id IN (
    SELECT '#' || unnest(regexp_extract_all(concat_ws(' ', order_note, admin_note), '\p{Nd}{17}'))
    FROM merged_lines WHERE order_month = (SELECT report_month FROM report_clock)
)
