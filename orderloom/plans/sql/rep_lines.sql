-- Of every order, the first line that a service rep entered and that is not cancelled.
-- uses: merged_lines
SELECT * FROM merged_lines
WHERE state <> 'cancelled' AND regexp_matches(campaign, '客服|跟單|銷售|行銷')
QUALIFY load_position = min(load_position) OVER (PARTITION BY order_id)
