-- uses: customer_ranks, month_revenue
SELECT order_month, coalesce(trunc(sum(spend)), 0)::BIGINT AS identified_rev,
    coalesce(trunc(sum(spend) FILTER (ranking <= 10)), 0)::BIGINT AS top10_rev,
    coalesce(trunc(sum(spend) FILTER (ranking <= 20)), 0)::BIGINT AS top20_rev,
    coalesce(round_even(1000 * top10_rev / nullif(identified_rev, 0), 0) / 10, 0) AS top10_pct,
    coalesce(round_even(1000 * top20_rev / nullif(identified_rev, 0), 0) / 10, 0) AS top20_pct
FROM month_revenue LEFT JOIN customer_ranks USING (order_month)
GROUP BY order_month
