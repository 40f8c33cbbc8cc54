-- uses: usable_rows
WITH sightings AS (
    SELECT * FROM usable_rows JOIN export_files ON source_file = file_name
    QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id, source_file)
)
SELECT order_id, source_file, modified_at AS seen_at,
    lag(state) OVER (PARTITION BY order_id ORDER BY modified_at, source_file) AS old_state, state AS new_state,
    greatest(0, date_sub('day', order_ts, modified_at))::INT AS days_late
FROM sightings
QUALIFY old_state <> new_state
