-- The seven weekdays and the 24 hours.
SELECT 'weekday' AS axis, unnest(range(7))::INT AS slot UNION ALL SELECT 'hour', unnest(range(24))::INT
