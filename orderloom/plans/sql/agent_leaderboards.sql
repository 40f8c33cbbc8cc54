-- uses: agent_orders, week_comparison, trailing_24h
WITH periods (period, opens, closes) AS (
    SELECT 'mtd', report_month, report_month + INTERVAL 1 MONTH FROM report_clock
    UNION ALL SELECT 'last_week', window_start - INTERVAL 7 DAYS, window_start FROM week_comparison
    WHERE period = 'this_week'
    UNION ALL SELECT period, window_start, window_end FROM trailing_24h WHERE period = 'last_24h'
    UNION ALL
    SELECT 'last_quarter', date_trunc('quarter', report_day) - INTERVAL 3 MONTHS, date_trunc('quarter', report_day)
    FROM report_clock
)
SELECT period, campaign, row_number() OVER (PARTITION BY period ORDER BY sum(agent_revenue) DESC, campaign)::INT
    AS ranking,
    trunc(sum(agent_revenue))::BIGINT AS rev, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    trunc(avg(agent_revenue))::BIGINT AS aov, count(DISTINCT date_trunc('month', order_ts))::INT AS active_months
FROM periods JOIN agent_orders ON order_ts >= opens AND order_ts < closes
GROUP BY period, campaign
QUALIFY ranking <= 10 OR period IN ('mtd', 'last_week')
