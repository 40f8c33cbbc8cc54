-- uses: sale_orders, report_clock
WITH members AS (
    SELECT *, date_trunc('month', first_order_ts)::DATE AS cohort_month,
        date_diff('month', cohort_month, order_month)::INT AS months_since
    FROM sale_orders WHERE customer_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(range(date_diff('month', cohort_month, (SELECT report_month FROM report_clock)) + 1))::INT
            AS months_since
    FROM members GROUP BY cohort_month
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
    round_even(1000 * active_customers / cohort_size, 0) / 10 AS retention_pct,
    coalesce(trunc(sum(order_total)), 0)::BIGINT AS rev
FROM cohorts LEFT JOIN members USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
