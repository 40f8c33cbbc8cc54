-- uses: month_revenue
SELECT this.order_month, this.rev,
    coalesce(month_ago.rev, 0) AS mom_rev,
    round_even(1000 * (this.rev - mom_rev) / nullif(mom_rev, 0), 0) / 10 AS mom_pct,
    coalesce(year_ago.rev, 0) AS yoy_rev,
    round_even(1000 * (this.rev - yoy_rev) / nullif(yoy_rev, 0), 0) / 10 AS yoy_pct
FROM month_revenue this
LEFT JOIN month_revenue month_ago ON month_ago.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN month_revenue year_ago ON year_ago.order_month = this.order_month - INTERVAL 1 YEAR
