-- uses: run_rate_projection, customer_health, first_vs_repeat_order
WITH gap AS (
    SELECT rev, target, projected_rev, greatest(0, target - rev) AS remaining,
        greatest(1, days_in_month - days_elapsed) AS days_left, days_elapsed, projected_rev >= target AS on_track
    FROM run_rate_projection JOIN report_clock USING (report_day)
), recovery AS (
    SELECT greatest(1, champion_customers // 10) AS recovery_reach,
        if(champion_rev > 0 AND champion_customers > 0, champion_rev // champion_customers, aov) AS recovery_value
    FROM customer_health JOIN first_vs_repeat_order ON order_kind = 'repeat'
)
SELECT rev, target, projected_rev, remaining, days_left, remaining // days_left AS daily_needed,
    rev // days_elapsed AS daily_average, on_track, recovery_reach, recovery_value,
    recovery_reach * recovery_value AS recovery_potential,
    round_even(1000 * recovery_potential / nullif(remaining, 0), 0) / 10 AS recovery_pct
FROM gap LEFT JOIN recovery ON remaining > 0 AND NOT on_track
