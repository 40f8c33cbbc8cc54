-- The nine segments and their suggested actions.
FROM (
    VALUES (0, 0, '潛在忠實', '培養'), (0, 1, '忠實客戶', '回饋'), (0, 2, '冠軍客戶', '維繫'),
        (1, 0, '有希望', '首購回訪'), (1, 1, '需關心', '優惠券'), (1, 2, '關注中', '再激活'),
        (2, 0, '流失', '放手'), (2, 1, '即將流失', '問卷/補貼'), (2, 2, '無法失去', '召回')
) cells (recency_class, value_class, segment, suggested_action)
