-- uses: referenced_orders
WITH old_orders AS (
    SELECT order_id AS referenced_id, arg_min(order_ts, load_position) AS old_ts, list(sku) AS old_skus
    FROM merged_lines WHERE state = 'cancelled' GROUP BY ALL
), amounts AS (
    SELECT order_id, reference_no, trunc(sum(goods.line_price)) AS amount
    FROM referenced_orders
    JOIN rep_lines USING (order_id)
    JOIN old_orders USING (referenced_id)
    JOIN merged_lines goods USING (order_id)
    WHERE order_id <> referenced_id AND rep_lines.order_ts >= old_ts AND rep_lines.order_ts < old_ts + INTERVAL 31 DAYS
        AND list_contains(old_skus, goods.sku)
    GROUP BY ALL
)
SELECT order_id, sum(amount)::BIGINT AS deduction FROM amounts GROUP BY order_id HAVING deduction > 0
