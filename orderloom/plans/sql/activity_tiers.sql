-- uses: stream_customer_history, report_clock
WITH tiers (tier, tier_name, shortest, longest) AS (
    VALUES (0, '活躍', 0, 30), (1, '溫層', 31, 90), (2, '冷卻', 91, 180), (3, '沉睡', 181, 365),
        (4, '流失', 366, 999999)
), idle AS (
    SELECT date_sub('day', last_order_ts, (SELECT eod FROM report_clock)) AS idle_days FROM stream_customer_history
)
SELECT tier, tier_name, count(idle_days) AS customers,
    coalesce(round_even(100 * customers / nullif(sum(customers) OVER (), 0), 0), 0)::INT AS customer_pct
FROM tiers LEFT JOIN idle ON idle_days BETWEEN shortest AND longest
GROUP BY tier, tier_name
