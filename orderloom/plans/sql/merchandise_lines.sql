-- uses: sale_lines
SELECT order_id, product_name, variant, order_ts, customer_id, sku, line_price, quantity
FROM sale_lines
WHERE NOT regexp_matches(
    product_name,
    '禮盒|包裝|贈品|運費|試戴|改圍|消磁聚寶盆|訂製|補差價|手工費|珍珠耳釘|'
        || '紫水晶小樹|補貼|客製化|加工|維修|保養|鑑定|證書|放大鏡|1元下單|下單專區'
)
