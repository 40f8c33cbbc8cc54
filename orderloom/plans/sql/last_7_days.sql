-- uses: sale_orders, report_clock
WITH days AS (
    SELECT order_day, coalesce(trunc(sum(order_total)), 0)::BIGINT AS rev, count(order_id) AS orders,
        order_day = report_day AS is_report_day
    FROM (SELECT report_day, report_day - unnest(range(least(7, days_elapsed)))::INT AS order_day FROM report_clock)
    LEFT JOIN sale_orders ON order_ts::DATE = order_day
    GROUP BY order_day, report_day
)
SELECT *, rev >= 150000 AS on_target, (count(*) FILTER (rev >= 150000) OVER ())::INT AS days_on_target,
    (sum(rev) OVER ())::BIGINT AS total_rev
FROM days
