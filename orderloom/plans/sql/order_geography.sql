-- uses: sale_orders
SELECT order_id,
    replace(coalesce(
        list_filter(
            ['臺北市', '新北市', '桃園市', '臺中市', '臺南市', '高雄市', '基隆市', '新竹市', '嘉義市', '新竹縣',
                '苗栗縣',
             '彰化縣', '南投縣', '雲林縣', '嘉義縣', '屏東縣', '宜蘭縣', '花蓮縣', '臺東縣', '澎湖縣', '金門縣',
             '連江縣'],
            lambda name: contains(place, name)
        )[1],
        nullif(regexp_extract(place, '[^\p{Nd}\s\pZ\x0b\x85]{2,3}[市縣]'), ''),
        '未知'
    ), '臺', '台') AS clean_city,
    coalesce(
        nullif(regexp_extract(
            address,
            '(?:臺北市|新北市|桃園市|臺中市|臺南市|高雄市|基隆市|新竹市|嘉義市|新竹縣|苗栗縣|'
                || '彰化縣|南投縣|雲林縣|嘉義縣|屏東縣|宜蘭縣|花蓮縣|臺東縣|澎湖縣|金門縣|連江縣)'
                || '[\s\pZ\x0b\x85]*([^\p{Nd}\s\pZ\x0b\x85]{1,4}[區鄉鎮市])',
            1
        ), ''),
        nullif(regexp_extract(address, '[^\p{Nd}\s\pZ\x0b\x85]{2,4}?[區鄉鎮]'), '')
    ) AS town
FROM (SELECT order_id, replace(city, '台', '臺') AS place, replace(full_address, '台', '臺') AS address
FROM sale_orders)
