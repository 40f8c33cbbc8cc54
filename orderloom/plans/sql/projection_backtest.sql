-- uses: day_revenue
WITH sums AS (
    SELECT today.order_day, least(7, day(today.order_day)) AS pace_days, sum(other.total) AS whole_month,
        sum(other.total) FILTER (other.order_day <= today.order_day) AS so_far,
        sum(other.total) FILTER (today.order_day - other.order_day BETWEEN 0 AND 6) AS recent
    FROM day_revenue today JOIN day_revenue other USING (order_month)
    WHERE order_month < (SELECT max(order_month) FROM merged_lines)
    GROUP BY today.order_day
)
SELECT order_day, trunc(so_far)::BIGINT AS rev_so_far,
    trunc((so_far * pace_days + recent * (last_day(order_day) - order_day)) / pace_days)::BIGINT AS projected_rev,
    trunc(whole_month)::BIGINT AS final_rev,
    if(final_rev > 0, round_even(1000 * (projected_rev - final_rev) / final_rev, 0) / 10, NULL) AS error_pct
FROM sums
