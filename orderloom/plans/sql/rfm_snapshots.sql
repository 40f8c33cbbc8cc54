-- Active customers classed at the end of every month, and for the report month at the end of the report day.
-- uses: sale_lines, report_clock
WITH months AS (
    SELECT unnest(generate_series((SELECT min(order_month) FROM sale_lines), report_month, INTERVAL 1 MONTH))::DATE
        AS shown, eod
    FROM report_clock
), profiles AS (
    SELECT shown, customer_id, date_sub('day', max(order_ts), cutoff)::INT AS recency_days, count(*) AS frequency,
        sum(order_total)::DECIMAL(28, 2) AS monetary, (100 * (10000 * frequency + monetary))::BIGINT AS cents
    FROM (SELECT shown, least(eod, last_day(shown) + INTERVAL 86399 SECONDS) AS cutoff FROM months)
    JOIN sale_lines ON order_ts <= cutoff
    WHERE customer_id IS NOT NULL
    GROUP BY shown, cutoff, customer_id
    HAVING max(order_ts) >= cutoff - INTERVAL 90 DAYS
), bounds AS (
    SELECT shown, count(*) AS population, quantile_cont(recency_days, [0.33, 0.67]) AS day_bounds,
        quantile_cont(cents, [0.33, 0.67]) AS cent_bounds
    FROM profiles GROUP BY shown
)
SELECT shown AS order_month, customer_id, recency_days, frequency, monetary, cents / 2000000 AS score,
    if(population < 3, 0, len(list_filter(day_bounds, lambda bound: recency_days > round(bound, 3))))::INT
        AS recency_class,
    if(population < 3, 0, len(list_filter(cent_bounds, lambda bound: cents > round(bound, 3))))::INT AS value_class
FROM profiles JOIN bounds USING (shown)
