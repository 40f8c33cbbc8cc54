-- uses: sale_orders, report_clock
WITH recent AS (
    SELECT if(isodow(order_ts) <= 5, 'weekday', 'weekend') AS day_type, hour(order_ts) AS at_hour
    FROM sale_orders WHERE order_ts >= (SELECT eod - INTERVAL 90 DAYS FROM report_clock)
), peaks AS (
    SELECT day_type, opens, count(at_hour) AS orders, count(*) FILTER (at_hour IN (opens, (opens + 1) % 24)) AS inside
    FROM (SELECT day_type, unnest(range(24))::INT AS opens FROM (SELECT unnest(['weekday', 'weekend']) AS day_type))
    LEFT JOIN recent USING (day_type)
    GROUP BY day_type, opens
    QUALIFY row_number() OVER (PARTITION BY day_type ORDER BY inside DESC, opens) = 1
)
SELECT day_type, orders, if(orders >= 5, opens, NULL) AS peak_start, (peak_start + 2) % 24 AS peak_end,
    if(orders >= 5, inside, NULL) AS peak_orders,
    round_even(1000 * peak_orders / nullif(orders, 0), 0) / 10 AS peak_pct,
    (peak_start + 19) % 24 AS post_start, (peak_start + 20) % 24 AS post_end
FROM peaks
