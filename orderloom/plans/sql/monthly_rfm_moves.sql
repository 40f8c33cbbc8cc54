-- uses: rfm_snapshots, segment_names
WITH states AS (
    SELECT order_month, customer_id, segment FROM rfm_snapshots JOIN segment_names USING (recency_class, value_class)
)
SELECT order_month, coalesce(earlier.segment, 'inactive') AS from_segment,
    coalesce(states.segment, 'inactive') AS to_segment,
    count(*) AS customers
FROM states
FULL JOIN (SELECT * REPLACE ((order_month + INTERVAL 1 MONTH)::DATE AS order_month) FROM states) earlier
    USING (order_month, customer_id)
WHERE order_month < (SELECT report_month FROM report_clock)
GROUP BY ALL
