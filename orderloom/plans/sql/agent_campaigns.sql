-- The campaigns that name a person.
-- uses: merged_lines
SELECT DISTINCT campaign FROM merged_lines
WHERE NOT regexp_full_match(replace(lower(trim(campaign, (FROM white_space))), ' ', ''), '\d{8}[a-z0-9]+')
    AND NOT regexp_matches(campaign, '推流|主頁參數|大帳|推廣|廣告')
    AND regexp_matches(campaign, '/|業務|代理|客服|跟單|銷售|店長|店員|老闆|員工')
