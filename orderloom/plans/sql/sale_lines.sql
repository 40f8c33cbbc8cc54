-- The lines that count as revenue, with all columns.
-- uses: merged_lines
SELECT * FROM merged_lines WHERE state = 'sale'
