-- uses: merged_lines
WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest([
        'email ' || nullif(lower(trim(email, (FROM white_space))), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM merged_lines WHERE customer_id IS NOT NULL
), genuine AS (
    FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), links AS (
    SELECT DISTINCT one.customer_id AS reached, other.customer_id AS onward FROM genuine one
    JOIN genuine other USING (contact)
), reach AS (
    SELECT DISTINCT customer_id, customer_id AS reached FROM contacts
    UNION SELECT customer_id, onward FROM reach JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
