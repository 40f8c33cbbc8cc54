-- The export rows with an order and a date, each as cancelled, a sale or unpaid.
-- uses: typed_rows
SELECT * EXCLUDE (zeroed_numbers), CASE
    WHEN trim(order_status, (FROM white_space)) IN ('已取消', '取消', '訂單已取消', 'cancelled', 'Cancelled')
        THEN 'cancelled'
    WHEN trim(coalesce(payment_status, ''), (FROM white_space)) IN ('', '已付款', '付款完成', '已收款', 'paid', 'Paid')
        THEN 'sale'
    ELSE 'unpaid' END AS state
FROM typed_rows
WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
