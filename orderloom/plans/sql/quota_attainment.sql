-- uses: import_plan, order_sources, month_revenue
WITH holders AS (
    FROM import_plan WHERE file_name = 'plan.json' AND kind = 'holder'
), matched AS (
    SELECT holder_id, sale_orders.order_month, trunc(sum(sale_orders.order_total))::BIGINT AS earned,
        count(*) AS matches, count(DISTINCT customer_id) AS buyers
    FROM sale_orders JOIN order_sources USING (order_id)
    JOIN holders ON match_value <> '' AND CASE match_type
        WHEN 'source' THEN source_label = match_value
        WHEN 'keyword' THEN try(regexp_matches(lower(campaign), lower(match_value))) END
    GROUP BY ALL
), quotas AS (
    SELECT holder_id, try_cast(plan_month || '-01' AS DATE) AS order_month, amount AS planned
    FROM import_plan WHERE file_name = 'plan.json' AND kind = 'quota'
)
SELECT order_month, holder_id, holder_name, coalesce(planned, 0) AS quota, coalesce(earned, 0) AS rev,
    coalesce(matches, 0) AS orders, coalesce(buyers, 0) AS customers,
    if(quota > 0, round_even(1000 * rev / quota, 0) / 10, NULL) AS achievement_pct
FROM (SELECT holder_id, holder_name, unnest((SELECT list(order_month) FROM month_revenue)) AS order_month FROM holders)
LEFT JOIN matched USING (holder_id, order_month)
LEFT JOIN quotas USING (holder_id, order_month)
