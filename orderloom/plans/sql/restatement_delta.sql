-- uses: merged_lines
WITH old_lines AS (
    SELECT *, CASE
        WHEN trim(order_status, (FROM white_space)) IN ('已取消', '取消', '訂單已取消', 'cancelled', 'Cancelled')
            THEN 'cancelled'
        WHEN trim(coalesce(payment_status, ''), (FROM white_space)) IN ('', '已付款', '付款完成', '已收款', 'paid',
            'Paid')
            THEN 'sale'
        ELSE 'unpaid' END AS state
    FROM archived_lines
), sides AS (
    SELECT side, order_month, order_id, count(*) AS size,
        CASE WHEN bool_or(state = 'sale') THEN 'sale' WHEN bool_or(state = 'cancelled') THEN 'cancelled'
            ELSE 'unpaid' END AS state,
        coalesce(max(coalesce(order_total, 0)) FILTER (state = 'sale'), 0) AS rev
    FROM (SELECT 'old' AS side, * FROM old_lines UNION ALL BY NAME SELECT 'new' AS side, * FROM merged_lines)
    WHERE order_month IN (SELECT order_month FROM archived_lines)
    GROUP BY side, order_month, order_id
)
SELECT order_month, order_id, coalesce(was.state, 'absent') AS old_state, coalesce(now.state, 'absent') AS new_state,
    coalesce(was.rev, 0) AS old_rev, coalesce(now.rev, 0) AS new_rev,
    coalesce(was.size, 0) AS old_lines, coalesce(now.size, 0) AS new_lines,
    (new_rev - old_rev)::DECIMAL(18, 2) AS rev_change
FROM (FROM sides WHERE side = 'old') was FULL JOIN (FROM sides WHERE side = 'new') now USING (order_month, order_id)
WHERE (was.state, was.rev, was.size) IS DISTINCT FROM (now.state, now.rev, now.size)
