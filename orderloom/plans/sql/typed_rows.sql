-- Every export row with typed values and its position in load order.
-- uses: white_space
WITH cells AS (
    SELECT row_id, source_file, nullif(COLUMNS(* EXCLUDE (row_id, source_file)), '') AS "\0",
        (FROM white_space) AS padding
    FROM export_lines
), parsed AS (
    SELECT *,
        list_transform([trim(order_date, padding), trim(member_since, padding)], lambda cell: CASE
            WHEN regexp_full_match(cell, '\d{4}(-\d\d-|/\d\d/)\d\d( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                AND cell[:4] BETWEEN '1678' AND '2261'
            THEN try_cast(replace(cell, '/', '-') AS TIMESTAMP) END) AS times,
        list_transform([trim(order_total, padding), trim(line_price, padding), trim(quantity, padding)], lambda cell:
            CASE WHEN regexp_full_match(cell, '-?\d{1,12}(\.\d\d?)?') THEN try_cast(cell AS DECIMAL(18, 2)) END
        ) AS numbers
    FROM cells
)
SELECT order_id, times[1] AS order_ts, order_status, payment_status, payment_method,
    coalesce(numbers[1], 0) AS order_total, shipping_method, recipient, city, product_name, variant,
    coalesce(numbers[2], 0) AS line_price, coalesce(numbers[3], 0) AS quantity, campaign, referral_code,
    order_source, customer_id, customer_name, email, phone, gender, member_level, times[2] AS member_since,
    address1, address2, full_address, sku, order_note, admin_note, source_file, row_id,
    date_trunc('month', times[1])::DATE AS order_month,
    (3 - list_count(numbers))::INT AS zeroed_numbers,
    row_number() OVER (ORDER BY NOT suffix(source_file, '.csv'), source_file, row_id) AS load_position
FROM parsed
