-- uses: rfm_snapshots
SELECT * EXCLUDE (order_month) FROM rfm_snapshots WHERE order_month = (SELECT report_month FROM report_clock)
