-- uses: sale_orders, report_clock
WITH recent AS (
    SELECT customer_id FROM sale_orders JOIN report_clock ON order_ts >= eod - INTERVAL 90 DAYS
), earlier AS (
    SELECT customer_id FROM sale_orders
    JOIN report_clock ON order_ts >= eod - INTERVAL 180 DAYS AND order_ts < eod - INTERVAL 90 DAYS
)
SELECT (SELECT count(customer_id) FROM (FROM earlier EXCEPT FROM recent)) AS churned,
    (SELECT count(customer_id) FROM (FROM earlier INTERSECT FROM recent)) AS retained,
    (SELECT count(customer_id) FROM (FROM recent EXCEPT FROM earlier)) AS gained
