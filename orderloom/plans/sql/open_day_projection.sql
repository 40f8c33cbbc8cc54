-- uses: mtd_kpi, pace_sums
SELECT report_day + later::INT AS run_day, report_day, rev, target, trunc(recent)::BIGINT AS recent_rev,
    (days_in_month - if(month(run_day) = month(report_day), day(run_day) - 1, days_elapsed))::INT AS days_left,
    trunc((so_far * pace_days + recent * days_left) / pace_days)::BIGINT AS projected_rev,
    round_even(1000 * projected_rev / nullif(target, 0), 0) / 10 AS projected_pct,
    if(last_month > 0, round_even(1000 * (projected_rev - last_month) / last_month, 0) / 10, 0) AS vs_last_month_pct,
    projected_rev >= target AS on_track
FROM mtd_kpi, (SELECT *, unnest(range(days_in_month - days_elapsed + 2)) AS later FROM pace_sums)
