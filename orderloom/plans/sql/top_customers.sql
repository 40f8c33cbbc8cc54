-- uses: customer_ranks, masked_names
SELECT order_month, ranking, customer_id, coalesce(mask, '匿名') AS masked_name, orders, trunc(spend)::BIGINT AS rev
FROM customer_ranks LEFT JOIN masked_names USING (customer_name)
WHERE ranking <= 15
