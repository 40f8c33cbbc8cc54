-- uses: sale_orders
WITH flagged AS (
    SELECT anchor_day, date_trunc('quarter', anchor_day)::DATE AS quarter_start, order_total,
        order_ts >= quarter_start AS so_far,
        date_trunc('quarter', order_ts) = quarter_start - INTERVAL 1 YEAR AS last_year,
        last_year AND order_ts::DATE <= anchor_day - INTERVAL 1 YEAR AS same_span
    FROM (SELECT *, (SELECT max(order_ts)::DATE FROM sale_lines) AS anchor_day FROM sale_orders)
)
SELECT anchor_day, quarter_start, (anchor_day - quarter_start + 1)::INT AS days_into,
    ((quarter_start + INTERVAL 3 MONTHS)::DATE - quarter_start)::INT AS days_total,
    trunc(sum(if(so_far, order_total, 0)))::BIGINT AS rev, count(*) FILTER (so_far) AS orders,
    trunc(sum(if(same_span, order_total, 0)))::BIGINT AS same_span_rev, count(*) FILTER (same_span) AS same_span_orders,
    trunc(sum(if(last_year, order_total, 0)))::BIGINT AS full_rev, count(*) FILTER (last_year) AS full_orders,
    if(same_span_rev > 0, round_even(1000 * (rev - same_span_rev) / same_span_rev, 0) / 10, NULL) AS yoy_pct,
    if(full_rev > 0, round_even(1000 * rev / full_rev, 0) / 10, NULL) AS progress_pct
FROM flagged
GROUP BY anchor_day, quarter_start
