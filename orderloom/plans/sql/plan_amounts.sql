-- The numbers at the root of every plan and in its monthly object.
-- uses: plan_objects
SELECT file_name, place, key, trunc(try_cast(value AS DOUBLE))::BIGINT AS amount
FROM (
    SELECT file_name, 'root' AS place, key, value, type FROM plan_objects, json_each(plan)
    UNION ALL SELECT file_name, 'monthly', key, value, type FROM plan_objects, json_each(plan -> 'monthly')
)
WHERE type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
