-- uses: usable_rows
WITH run_days AS (
    SELECT DISTINCT modified_at::DATE AS run_day FROM export_files
), known_lines AS (
    SELECT run_day, order_id, load_position, state, order_month, order_total, customer_id
    FROM usable_rows JOIN export_files ON file_name = source_file JOIN run_days ON modified_at::DATE <= run_day
    QUALIFY load_position = max(load_position) OVER (PARTITION BY run_day, order_id, product_name, variant)
), known_orders AS (
    FROM known_lines WHERE state = 'sale'
    QUALIFY load_position = min(load_position) OVER (PARTITION BY run_day, order_id)
), figures AS (
    SELECT run_day, order_month, trunc(sum(order_total))::BIGINT AS rev, count(*) AS orders,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER (first_month = order_month) AS new_customers
    FROM (SELECT *, min(order_month) OVER (PARTITION BY run_day, customer_id) AS first_month FROM known_orders)
    GROUP BY run_day, order_month
), shown AS (
    SELECT DISTINCT run_days.run_day, order_month FROM figures JOIN run_days ON figures.run_day <= run_days.run_day
)
SELECT *, rev - lag(rev) OVER (PARTITION BY order_month ORDER BY run_day) AS rev_change
FROM (
    SELECT run_day, order_month, coalesce(rev, 0) AS rev, coalesce(orders, 0) AS orders,
        coalesce(customers, 0) AS customers, coalesce(new_customers, 0) AS new_customers
    FROM shown LEFT JOIN figures USING (run_day, order_month)
)
