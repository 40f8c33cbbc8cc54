-- The first unpaid line of every order that has one, with its wait at the end of the report day.
-- uses: report_clock
SELECT *, trunc(order_total)::BIGINT AS amount,
    date_sub('hour', order_ts, (SELECT eod FROM report_clock)) AS hours_waiting,
    order_ts >= (SELECT eod - INTERVAL 48 HOURS FROM report_clock) AS needs_follow_up
FROM merged_lines WHERE state = 'unpaid'
QUALIFY load_position = min(load_position) OVER (PARTITION BY order_id)
