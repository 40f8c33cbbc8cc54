-- uses: month_orders, masked_names
WITH listed AS (
    SELECT order_id, coalesce(string_agg(product_name, ' / ' ORDER BY load_position), '') AS products
    FROM sale_lines GROUP BY ALL
), recent AS (
    SELECT *, trim(coalesce(campaign, ''), (FROM white_space)) AS tag, (FROM white_space) AS padding
    FROM month_orders WHERE order_ts >= (SELECT eod - INTERVAL 1 DAY FROM report_clock)
)
SELECT order_id, row_number() OVER (ORDER BY products, order_id) AS ranking, order_ts, products,
    trunc(order_total)::BIGINT AS amount, coalesce(mask, '匿名') AS masked_name,
    CASE WHEN tag = '' THEN '—'
        WHEN contains(tag, '/')
            THEN coalesce(nullif(trim(split_part(tag, '/', 2), padding), ''), trim(split_part(tag, '/', 1), padding))
        WHEN contains(tag, 'FB') THEN 'FB'
        WHEN contains(tag, '推流') THEN '來源'
        WHEN length(tag) > 10 AND tag[1] BETWEEN '0' AND '9' THEN '業務'
        ELSE tag END AS agent_label
FROM recent JOIN listed USING (order_id) LEFT JOIN masked_names USING (customer_name)
