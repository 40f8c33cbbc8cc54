WITH named AS (
    SELECT *, regexp_full_match(file_name, 'export_\d{8}_to_\d{8}_\d{8}_\d{6}\.xlsx') AS is_download,
        if(is_download, file_name[8:15], NULL) AS range_start, if(is_download, file_name[20:27], NULL) AS range_end
    FROM export_files
), judged AS (
    SELECT *, first(file_name) OVER (PARTITION BY range_start, range_end ORDER BY modified_at DESC, file_name DESC)
        AS best
    FROM named
)
SELECT file_name, range_start, range_end, NOT is_download OR best = file_name AS kept,
    if(kept, NULL, best) AS superseded_by,
    (SELECT count(*) FROM export_lines WHERE source_file = file_name) AS row_count
FROM judged
