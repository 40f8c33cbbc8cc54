-- uses: unpaid_headers, masked_names
SELECT order_id, row_number() OVER (ORDER BY hours_waiting DESC, order_id) AS ranking, order_ts, amount,
    hours_waiting::INT AS hours_waiting, (hours_waiting // 24)::INT AS days_waiting,
    coalesce(mask, '匿名') AS masked_name
FROM unpaid_headers LEFT JOIN masked_names USING (customer_name)
WHERE needs_follow_up
