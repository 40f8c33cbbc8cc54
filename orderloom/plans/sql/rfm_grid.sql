-- uses: rfm_scores, segment_names
SELECT recency_class, value_class, segment, suggested_action, 3 - recency_class AS r_score, value_class + 1 AS fm_score,
    count(customer_id) AS customers, coalesce(sum(trunc(monetary)), 0)::BIGINT AS monetary,
    (SELECT count(*) FROM rfm_scores) AS population
FROM segment_names LEFT JOIN rfm_scores USING (recency_class, value_class)
GROUP BY recency_class, value_class, segment, suggested_action
