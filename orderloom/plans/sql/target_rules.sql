-- The amounts that can be a month's target, with their precedence. A null month stands for every month.
-- uses: plan_amounts
SELECT file_name, if(place = 'root' AND key IN ('_default_monthly', '_default'), NULL, key) AS plan_month, amount,
    CASE WHEN place = 'monthly' THEN 1 WHEN key = '_default_monthly' THEN 2 WHEN key = '_default' THEN 4 ELSE 3 END
        AS precedence
FROM plan_amounts
UNION ALL SELECT file_name, NULL, 4500000, 5 FROM (SELECT file_name FROM plan_files UNION SELECT 'plan.json')
