-- uses: basket_items
WITH RECURSIVE everything AS (
    SELECT count(DISTINCT order_id) FROM basket_items
), grown AS (
    SELECT order_id, [product_name] AS bundle, baskets FROM basket_items
    UNION ALL
    SELECT * FROM (
        SELECT order_id, list_append(bundle, product_name), count(*) OVER (PARTITION BY bundle, product_name) AS holding
        FROM grown JOIN basket_items USING (order_id)
        WHERE product_name > bundle[-1]
    )
    WHERE holding >= 5 AND 5000 * holding >= (FROM everything)
)
SELECT array_to_string(bundle, ' / ') AS products, len(bundle)::INT AS bundle_size, baskets,
    baskets / (FROM everything) AS support
FROM (SELECT DISTINCT bundle, baskets FROM grown WHERE len(bundle) > 1)
