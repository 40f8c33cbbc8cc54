-- Every customer name that is not blank, with its masked form.
-- uses: merged_lines
SELECT customer_name, CASE length(name) WHEN 1 THEN name WHEN 2 THEN name[1] || 'O'
    ELSE name[1] || 'O' || name[-1] END AS mask
FROM (SELECT DISTINCT customer_name, trim(customer_name, (FROM white_space)) AS name FROM merged_lines)
WHERE name <> ''
