-- uses: mtd_kpi, pace_sums
SELECT report_day, rev, target, trunc(recent)::BIGINT AS recent_rev, days_in_month - days_elapsed AS days_left,
    trunc((so_far * pace_days + recent * days_left) / pace_days)::BIGINT AS projected_rev,
    round_even(1000 * projected_rev / nullif(target, 0), 0) / 10 AS projected_pct,
    if(last_month > 0, round_even(1000 * (projected_rev - last_month) / last_month, 0) / 10, 0) AS vs_last_month_pct,
    CASE WHEN rev / nullif(target, 0) >= days_elapsed / days_in_month THEN 'high'
        WHEN rev / nullif(target, 0) >= 85 * days_elapsed / (100 * days_in_month) THEN 'medium'
        ELSE 'low' END AS confidence
FROM mtd_kpi, pace_sums
