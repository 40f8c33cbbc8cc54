-- uses: target_rules, month_revenue
SELECT file_name, order_month, arg_min(amount, precedence) AS target, rev,
    round_even(1000 * rev / nullif(target, 0), 0) / 10 AS achievement_pct
FROM target_rules JOIN month_revenue ON plan_month IS NULL OR plan_month = strftime(order_month, '%Y-%m')
WHERE file_name IN (SELECT file_name FROM plan_files)
GROUP BY file_name, order_month, rev
