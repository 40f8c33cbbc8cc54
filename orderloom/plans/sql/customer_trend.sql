-- uses: sale_orders, report_clock
WITH periods (period, opens, closes, thirds) AS (
    SELECT 'recent', max(eod) - INTERVAL 29 DAYS, max(eod) + INTERVAL 1 DAY, 1 FROM report_clock
    UNION ALL SELECT 'prior', max(eod) - INTERVAL 119 DAYS, max(eod) - INTERVAL 29 DAYS, 3 FROM report_clock
), inside AS (
    SELECT *, count(*) OVER (PARTITION BY period, customer_id) AS own_orders
    FROM periods LEFT JOIN sale_orders ON order_ts >= opens AND order_ts < closes
), sums AS (
    SELECT period, thirds, count(order_id) AS sold, count(DISTINCT customer_id) AS buyers,
        count(DISTINCT customer_id) FILTER (first_order_ts >= opens) AS newcomers,
        count(DISTINCT customer_id) FILTER (own_orders > 1) AS repeaters,
        coalesce(trunc(sum(order_total)), 0) AS total, coalesce(trunc(avg(order_total)), 0)::BIGINT AS aov
    FROM inside GROUP BY ALL
)
SELECT period, round(sold / thirds)::BIGINT AS orders, round(buyers / thirds)::BIGINT AS customers,
    round(newcomers / thirds)::BIGINT AS new_customers,
    round((buyers - newcomers) / thirds)::BIGINT AS returning_customers,
    round(total / thirds)::BIGINT AS rev, aov,
    coalesce(round_even(1000 * newcomers / nullif(buyers, 0), 0) / 10, 0) AS new_pct,
    coalesce(round_even(1000 * repeaters / nullif(buyers, 0), 0) / 10, 0) AS repeat_pct
FROM sums
