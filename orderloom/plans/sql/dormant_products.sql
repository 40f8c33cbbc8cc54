-- uses: sale_lines, report_clock
WITH products AS (
    SELECT product_name, max(order_ts) AS last_sold_ts,
        date_sub('day', max(order_ts), (SELECT eod FROM report_clock))::INT AS idle_days
    FROM sale_lines WHERE product_name IS NOT NULL
    GROUP BY product_name
)
SELECT row_number() OVER (ORDER BY idle_days DESC, product_name)::INT AS ranking, *, count(*) OVER () AS dormant_count
FROM products WHERE idle_days >= 60
QUALIFY ranking <= 10
