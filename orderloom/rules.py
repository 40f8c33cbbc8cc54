"""Business rules: keywords, labels and thresholds. The defaults suit a Taiwanese jewellery shop."""

from dataclasses import dataclass

Keywords = tuple[str, ...]
LabelledKeywords = tuple[tuple[str, Keywords], ...]


@dataclass(frozen=True)
class Rules:
    """Shop-specific configuration for the metrics. Override fields to support another shop."""

    # Download file name: the prefix, then a regex that captures the file's start and end dates.
    download_prefix: str = "export"
    download_name: str = r"_([0-9]{8})_to_([0-9]{8})_[0-9]{8}_[0-9]{6}\.xlsx"

    # Status values, matched exactly after trimming.
    paid_statuses: Keywords = ("已付款", "付款完成", "已收款", "paid", "Paid")
    cancelled_statuses: Keywords = (
        "已取消",
        "取消",
        "訂單已取消",
        "cancelled",
        "Cancelled",
    )

    # Campaign keywords that identify sales agents, advertisements and service reps.
    agent_words: Keywords = (
        "業務",
        "代理",
        "客服",
        "跟單",
        "銷售",
        "店長",
        "店員",
        "老闆",
        "員工",
    )
    advertising_words: Keywords = ("推流", "主頁參數", "大帳", "推廣", "廣告")
    service_rep_words: Keywords = ("客服", "跟單", "銷售", "行銷")

    # Source labels for orders with a campaign. The first channel with a matching keyword applies.
    agent_source: str = "業務推薦"
    ad_channels: LabelledKeywords = (
        ("LINE 來源", ("line",)),
        ("Facebook 來源", ("fb", "facebook")),
        ("Instagram 來源", ("ig", "instagram")),
        ("TikTok 來源", ("tk", "tiktok")),
        ("YouTube 來源", ("yt", "youtube")),
        ("Threads 來源", ("threads",)),
    )
    content_source: str = "內容導流"

    # Source labels for orders without a campaign, matched on sales channel keywords.
    sales_channels: LabelledKeywords = (
        ("Facebook 來源", ("fb", "facebook")),
        ("Instagram 來源", ("ig", "instagram")),
        ("LINE 來源", ("line",)),
        ("蝦皮", ("蝦皮",)),
        ("直播", ("直播",)),
        ("實體店", ("實體店",)),
        ("WhatsApp", ("whatsapp",)),
    )
    direct_channels: Keywords = ("direct", "website", "website_web", "website_mobile")
    direct_words: Keywords = ("前台購物網站",)
    direct_source: str = "直接/官網"
    other_source: str = "其他"

    # Short labels in the order feed.
    anonymous_name: str = "匿名"
    no_agent_label: str = "—"
    campaign_labels: LabelledKeywords = (("FB", ("FB",)), ("來源", ("推流",)))
    coded_campaign_label: str = "業務"

    # Product name keywords that identify packaging, fees, services, gifts and payment placeholders.
    non_merchandise_words: Keywords = (
        "禮盒",
        "包裝",
        "贈品",
        "運費",
        "試戴",
        "改圍",
        "消磁聚寶盆",
        "訂製",
        "補差價",
        "手工費",
        "珍珠耳釘",
        "紫水晶小樹",
        "補貼",
        "客製化",
        "加工",
        "維修",
        "保養",
        "鑑定",
        "證書",
        "放大鏡",
        "1元下單",
        "下單專區",
    )

    # Taiwan's cities and counties in order of precedence, and their mapping to sales regions.
    cities: Keywords = (
        "臺北市",
        "新北市",
        "桃園市",
        "臺中市",
        "臺南市",
        "高雄市",
        "基隆市",
        "新竹市",
        "嘉義市",
        "新竹縣",
        "苗栗縣",
        "彰化縣",
        "南投縣",
        "雲林縣",
        "嘉義縣",
        "屏東縣",
        "宜蘭縣",
        "花蓮縣",
        "臺東縣",
        "澎湖縣",
        "金門縣",
        "連江縣",
    )
    unknown_city: str = "未知"
    regions: LabelledKeywords = (
        ("北北基桃", ("新北市", "台北市", "桃園市", "基隆市")),
        ("桃竹苗", ("新竹縣", "新竹市", "苗栗縣")),
        ("中彰投", ("台中市", "彰化縣", "南投縣")),
        ("雲嘉南", ("雲林縣", "嘉義縣", "嘉義市", "台南市")),
        ("高屏", ("高雄市", "屏東縣")),
        ("東部離島", ("宜蘭縣", "花蓮縣", "台東縣", "澎湖縣", "金門縣", "連江縣")),
    )

    # Customer (segment, suggested action) matrix: rows from most to least recent, columns from low to high value.
    segments: tuple[tuple[tuple[str, str], ...], ...] = (
        (("潛在忠實", "培養"), ("忠實客戶", "回饋"), ("冠軍客戶", "維繫")),
        (("有希望", "首購回訪"), ("需關心", "優惠券"), ("關注中", "再激活")),
        (("流失", "放手"), ("即將流失", "問卷/補貼"), ("無法失去", "召回")),
    )
    segment_percentiles: tuple[int, int] = (33, 67)
    spend_per_purchase: int = 10_000
    active_days: int = 90

    # Activity tiers and repurchase buckets, each with its lower bound in days.
    activity_tiers: tuple[tuple[str, int], ...] = (
        ("活躍", 0),
        ("溫層", 31),
        ("冷卻", 91),
        ("沉睡", 181),
        ("流失", 366),
    )
    repurchase_buckets: tuple[int, ...] = (0, 8, 31, 61, 91, 181)

    # Keywords that identify the two highest loyalty levels.
    senior_words: Keywords = ("資深",)
    vip_words: Keywords = ("VIP", "頂級")

    # Amounts, in the shop's currency.
    daily_target: int = 150_000
    middle_order_range: tuple[int, int] = (3_000, 10_000)
    spend_bands: tuple[int, ...] = (0, 2_000, 5_000, 10_000, 30_000)
    high_order: int = 15_000

    # A product that sells more units than this in a month is a payment placeholder (quantity is the amount paid).
    placeholder_units: int = 1_000

    # Window in whole days for re-entering a cancelled order, and whether duplicate references are each deducted.
    reorder_days: int = 30
    deduct_every_mention: bool = True

    # Age thresholds for the watch lists.
    dormant_days: int = 60
    unpaid_hours: int = 48
    stale_hours: int = 24


DEFAULT_RULES = Rules()
