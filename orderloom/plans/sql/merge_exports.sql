-- uses: merged_lines
SELECT * EXCLUDE (load_position, state) FROM merged_lines
