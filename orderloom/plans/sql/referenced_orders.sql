-- uses: rep_lines
SELECT order_id, generate_subscripts(found, 1)::INT AS reference_no, '#' || unnest(found) AS referenced_id
FROM (
    SELECT order_id,
        list_concat(regexp_extract_all(order_note, '\p{Nd}{17}'), regexp_extract_all(admin_note, '\p{Nd}{17}')) AS found
    FROM rep_lines
)
