-- uses: month_orders, order_geography
WITH regions (sales_region, cities) AS (
    VALUES ('北北基桃', ['新北市', '台北市', '桃園市', '基隆市']), ('桃竹苗', ['新竹縣', '新竹市', '苗栗縣']),
        ('中彰投', ['台中市', '彰化縣', '南投縣']), ('雲嘉南', ['雲林縣', '嘉義縣', '嘉義市', '台南市']),
        ('高屏', ['高雄市', '屏東縣']), ('東部離島', ['宜蘭縣', '花蓮縣', '台東縣', '澎湖縣', '金門縣', '連江縣'])
)
SELECT sales_region, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
    coalesce(trunc(sum(order_total)), 0)::BIGINT AS rev, coalesce(trunc(avg(order_total)), 0)::BIGINT AS aov
FROM regions LEFT JOIN (FROM month_orders JOIN order_geography USING (order_id)) ON list_contains(cities, clean_city)
GROUP BY ALL
