-- uses: report_clock
SELECT *, greatest(0, epoch(checked_at - newest_sale_ts) / 3600) AS stale_hours, stale_hours > 24 AS is_stale
FROM (
    SELECT max(modified_at) AS checked_at, (SELECT newest_sale_ts FROM report_clock) AS newest_sale_ts FROM export_files
)
