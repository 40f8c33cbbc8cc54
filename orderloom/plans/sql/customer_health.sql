-- uses: member_level_sales
WITH mix AS (
    SELECT count(DISTINCT customer_id) FILTER (first_order_ts >= order_month) AS new_customers,
        count(DISTINCT customer_id) FILTER (first_order_ts < order_month) AS returning_customers,
        coalesce(round_even(1000 * new_customers / nullif(count(DISTINCT customer_id), 0), 0), 0) AS per_mille
    FROM month_orders
), levels AS (
    SELECT *, contains(member_level, '資深') AS senior, NOT senior AND regexp_matches(member_level, 'VIP|頂級') AS vip
    FROM member_level_sales
), members AS (
    SELECT coalesce(sum(customers) FILTER (senior), 0)::BIGINT AS senior_customers,
        coalesce(sum(rev) FILTER (senior), 0)::BIGINT AS senior_rev,
        coalesce(sum(customers) FILTER (vip), 0)::BIGINT AS vip_customers,
        coalesce(sum(rev) FILTER (vip), 0)::BIGINT AS vip_rev
    FROM levels
)
SELECT new_customers, returning_customers, per_mille / 10 AS new_pct, (1000 - per_mille) / 10 AS returning_pct,
    members.*, senior_customers + vip_customers AS champion_customers, senior_rev + vip_rev AS champion_rev
FROM mix, members
