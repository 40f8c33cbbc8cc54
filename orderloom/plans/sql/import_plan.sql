-- uses: plan_amounts
WITH layouts AS (
    SELECT file_name, list_contains(json_keys(plan), 'monthly') AS is_current FROM plan_objects
), defaults AS (
    SELECT file_name, max(amount) FILTER (key = '_default_monthly') AS modern,
        max(amount) FILTER (key = '_default') AS legacy
    FROM plan_amounts WHERE place = 'root' GROUP BY ALL
), holders AS (
    SELECT file_name, key::INT AS place,
        list_transform(['id', 'name', 'match_type', 'match_value', 'note'],
            lambda field: if(json_type(value, field) = 'VARCHAR', json_extract_string(value, field), NULL)) AS texts
    FROM plan_objects, json_each(plan -> 'quota_holders')
    WHERE json_type(plan, 'quota_holders') = 'ARRAY'
)
SELECT file_name, kind, plan_month, holder_id, amount, holder_name, match_type, match_value, note
FROM (
    SELECT file_name, 'default' AS kind, coalesce(if(is_current, modern, legacy), modern, legacy, 4500000) AS amount
    FROM layouts LEFT JOIN defaults USING (file_name)
    UNION ALL BY NAME
    SELECT file_name, 'target' AS kind, key AS plan_month, amount
    FROM plan_amounts JOIN layouts USING (file_name)
    WHERE place = if(is_current, 'monthly', 'root') AND regexp_full_match(key, '\d{4}-\d\d')
    UNION ALL BY NAME
    SELECT file_name, 'holder' AS kind, texts[1] AS holder_id, texts[2] AS holder_name, texts[3] AS match_type,
        texts[4] AS match_value, texts[5] AS note
    FROM holders WHERE texts[1] IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY file_name, texts[1])
    UNION ALL BY NAME
    SELECT file_name, 'quota' AS kind, months.key AS plan_month, quotas.key AS holder_id,
        trunc(try_cast(quotas.value AS DOUBLE))::BIGINT AS amount
    FROM plan_objects, json_each(plan -> 'quotas') months, json_each(months.value) quotas
    WHERE regexp_full_match(months.key, '\d{4}-\d\d') AND months.type = 'OBJECT'
        AND quotas.type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
