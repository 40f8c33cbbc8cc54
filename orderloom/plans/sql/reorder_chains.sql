-- uses: merged_lines
WITH RECURSIVE headers AS (
    SELECT *, bool_or(state = 'cancelled') OVER (PARTITION BY order_id) AS has_cancelled
    FROM merged_lines QUALIFY load_position = min(load_position) OVER (PARTITION BY order_id)
), mentions AS (
    SELECT order_id, order_ts, '#' || unnest(
        list_concat(regexp_extract_all(order_note, '\p{Nd}{17}'), regexp_extract_all(admin_note, '\p{Nd}{17}'))
    ) AS parent_id
    FROM headers
), parents AS (
    SELECT child.order_id, parent_id
    FROM mentions child JOIN headers parent ON parent.order_id = parent_id
    WHERE has_cancelled AND parent.order_ts < child.order_ts AND child.order_ts < parent.order_ts + INTERVAL 31 DAYS
    QUALIFY row_number() OVER (PARTITION BY child.order_id ORDER BY parent.order_ts DESC, parent_id DESC) = 1
), walks AS (
    SELECT order_id, parent_id, parent_id AS root_id, 1 AS depth FROM parents
    UNION ALL
    SELECT walks.order_id, walks.parent_id, parents.parent_id, depth + 1 FROM walks JOIN parents
        ON parents.order_id = root_id
)
SELECT walks.*, root.campaign AS root_campaign, date_sub('day', root.order_ts, own.order_ts)::INT AS days_since_root
FROM walks JOIN headers own USING (order_id) JOIN headers root ON root.order_id = root_id
WHERE root_id NOT IN (SELECT order_id FROM parents)
