-- uses: sale_orders
SELECT order_id, order_ts, order_month, (order_month + INTERVAL 1 MONTH)::DATE AS next_month,
    (order_month - INTERVAL 1 MONTH)::DATE AS previous_month, day(last_day(order_month))::INT AS days_in_month,
    date_trunc('quarter', order_ts)::DATE AS quarter_start, (quarter_start + INTERVAL 3 MONTHS)::DATE AS next_quarter,
    (quarter_start - INTERVAL 3 MONTHS)::DATE AS previous_quarter, date_trunc('week', order_ts)::DATE AS week_start,
    (isodow(order_ts) - 1)::INT AS weekday, hour(order_ts)::INT AS order_hour
FROM sale_orders
