-- The orders of the report month.
-- uses: sale_orders, report_clock
SELECT * FROM sale_orders WHERE order_month = (SELECT report_month FROM report_clock)
