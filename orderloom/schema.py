"""Column definitions and schemas for raw order exports and typed order lines."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps export file headers to column names.
EXPORT_HEADERS = {
    "訂單號碼": "order_id",
    "訂單日期": "order_date",
    "訂單狀態": "order_status",
    "付款狀態": "payment_status",
    "付款方式": "payment_method",
    "訂單合計": "order_total",
    "送貨方式": "shipping_method",
    "收件人": "recipient",
    "城市": "city",
    "商品名稱": "product_name",
    "選項": "variant",
    "商品結帳價": "line_price",
    "數量": "quantity",
    "推薦活動": "campaign",
    "推薦代碼": "referral_code",
    "訂單來源": "order_source",
    "顧客 ID": "customer_id",
    "顧客": "customer_name",
    "電郵": "email",
    "電話號碼": "phone",
    "性別": "gender",
    "會員等級": "member_level",
    "會員註冊日期": "member_since",
    "地址 1": "address1",
    "地址 2": "address2",
    "完整地址": "full_address",
    "商品貨號": "sku",
    "訂單備註": "order_note",
    "管理員備註": "admin_note",
}

EXPORT_COLUMNS = tuple(EXPORT_HEADERS.values())
AMOUNT_COLUMNS = ("order_total", "line_price", "quantity")
STATUS_COLUMNS = ("order_status", "payment_status")
NOTE_COLUMNS = ("order_note", "admin_note")

# The deduplication key for order lines across exports, and the lineage columns of each line version.
LINE_KEY = ("order_id", "product_name", "variant")
ORIGIN_COLUMNS = ("source_file", "row_id")

# Order-level columns that reports read from an order's header line.
HEADER_COLUMNS = (
    "order_ts",
    "order_month",
    "order_total",
    "customer_id",
    "customer_name",
    "member_level",
    "campaign",
    "order_source",
    "city",
    "full_address",
    *ORIGIN_COLUMNS,
)

MONEY = DecimalType(18, 2)


def _typed_field(name: str) -> StructField:
    if name == "order_date":
        return StructField("order_ts", TimestampNTZType())
    if name == "member_since":
        return StructField(name, TimestampNTZType())
    return StructField(name, MONEY if name in AMOUNT_COLUMNS else StringType())


_ORIGIN_FIELDS = [
    StructField("source_file", StringType()),
    StructField("row_id", LongType()),
]
_TYPED_FIELDS = [_typed_field(name) for name in EXPORT_COLUMNS]
_MONTH_FIELDS = [StructField("order_month", DateType())]

RAW_SCHEMA = StructType(
    _ORIGIN_FIELDS + [StructField(name, StringType()) for name in EXPORT_COLUMNS]
)
LINE_SCHEMA = StructType(_TYPED_FIELDS + _ORIGIN_FIELDS + _MONTH_FIELDS)
ARCHIVE_SCHEMA = StructType(_TYPED_FIELDS + _MONTH_FIELDS)
