-- Orders with their spend band, which is 0 for a negative total.
-- uses: sale_orders
SELECT *, len(list_filter([0, 2000, 5000, 10000, 30000], lambda bound: order_total >= bound))::INT AS band
FROM sale_orders
