-- uses: stream_customer_history
WITH buckets (bucket, shortest, longest) AS (
    VALUES ('0-7', 0, 7), ('8-30', 8, 30), ('31-60', 31, 60), ('61-90', 61, 90), ('91-180', 91, 180),
        ('181+', 181, 999999)
), waits AS (
    SELECT date_sub('day', first_order_ts, second_order_ts) AS wait FROM stream_customer_history
)
SELECT bucket, count(*) FILTER (wait BETWEEN shortest AND longest) AS customers,
    coalesce(round_even(100 * customers / nullif(count(wait), 0), 0), 0)::INT AS customer_pct,
    coalesce(trunc(median(wait)), 0)::INT AS median_days, coalesce(trunc(avg(wait)), 0)::INT AS mean_days,
    round_even(100 * count(wait) / count(*), 0)::INT AS repeat_pct
FROM buckets LEFT JOIN waits ON true
GROUP BY bucket
