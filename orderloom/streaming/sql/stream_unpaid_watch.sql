-- uses: unpaid_headers
SELECT order_id, order_ts, customer_id, amount, hours_waiting, needs_follow_up FROM unpaid_headers
