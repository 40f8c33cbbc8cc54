-- uses: sale_orders, agent_campaigns
SELECT order_id, order_month, order_total, CASE
    WHEN campaign IN (FROM agent_campaigns) THEN '業務推薦'
    WHEN contains(tag, 'line') THEN 'LINE 來源'
    WHEN regexp_matches(tag, 'fb|facebook') THEN 'Facebook 來源'
    WHEN regexp_matches(tag, 'ig|instagram') THEN 'Instagram 來源'
    WHEN regexp_matches(tag, 'tk|tiktok') THEN 'TikTok 來源'
    WHEN regexp_matches(tag, 'yt|youtube') THEN 'YouTube 來源'
    WHEN contains(tag, 'threads') THEN 'Threads 來源'
    WHEN tag <> '' THEN '內容導流'
    WHEN regexp_matches(channel, 'fb|facebook') THEN 'Facebook 來源'
    WHEN regexp_matches(channel, 'ig|instagram') THEN 'Instagram 來源'
    WHEN contains(channel, 'line') THEN 'LINE 來源'
    WHEN contains(channel, '蝦皮') THEN '蝦皮'
    WHEN contains(channel, '直播') THEN '直播'
    WHEN contains(channel, '實體店') THEN '實體店'
    WHEN contains(channel, 'whatsapp') THEN 'WhatsApp'
    WHEN channel IN ('', 'direct', 'website', 'website_web', 'website_mobile') OR contains(channel, '前台購物網站')
        THEN '直接/官網'
    ELSE '其他' END AS source_label
FROM (
    SELECT *, lower(trim(coalesce(campaign, ''), (FROM white_space))) AS tag,
        lower(trim(coalesce(order_source, ''), (FROM white_space))) AS channel
    FROM sale_orders
)
