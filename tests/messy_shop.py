"""A small synthetic shop dataset that exercises edge cases.

Low-cardinality values produce frequent ties. Timestamps fall on and one second either side of every window
boundary, lines of the same order have conflicting values, and later exports update, redate and cancel them.
"""

import itertools
import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from orderloom.periods import add_months
from tests.support import files, order_id

FILE_NAMES = [
    "b.csv",
    "門市.csv",
    "A.xlsx",
    "a.CSV",
    "export_20240101_to_20240131_20240201_090000.xlsx",
    "export_20240101_to_20240131_20240202_090000.xlsx",
    "export_20240101_to_20240131_20240203_090000 (1).xlsx",
]
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HEADER_VALUES = {
    "order_status": ["done"] * 8
    + [None, "", "已取消", f"{WIDE_SPACE}取消\t", "cancelled", "CANCELLED"],
    "payment_status": ["已付款"] * 6
    + [None, "", "\xa0", " paid ", "PAID", "未付款", "已退款"],
    "order_total": [
        "0",
        "-5.50",
        "1999.99",
        "2000",
        "3000",
        " 5000\xa0",
        "10000",
        "10000.01",
        "15000",
        "30000",
        "0.5",
        "150000",
        "1,200",
        "1e3",
        None,
    ],
    "customer_id": ["big"] * 25
    + [None, "", " "] * 2
    + [f"c{number}" for number in range(60)]
    + ["𠮷", "￮"],
    "customer_name": [
        None,
        " ",
        "王",
        "王明",
        f"{WIDE_SPACE}歐陽小明 ",
        "𠮷田𠮷",
        "Al",
    ],
    "member_level": [None, "一般", "一般 ", "資深", "資深 VIP", "VIP", "vip", "頂級"],
    "campaign": [
        *[None] * 8,
        "",
        "\t",
        "業務/",
        "/",
        "a/ b /c",
        "店長",
        "店長 ",
        "行銷",
        "FB推流/A",
        "推流",
        "online",
        "fb_line",
        "campaign",
        "TikTok",
        "YT",
        "threads",
        "20260401 abc123",
        *["客服/R1/台北", "跟單/R2", "行銷/R3"] * 4,
        *[f"業務/A{number}" for number in range(14)],
    ],
    "order_source": [
        None,
        " ",
        "FaceBook",
        "ig",
        "Line",
        "蝦皮直播",
        "直播",
        "實體店",
        "WhatsApp",
        f" Direct{WIDE_SPACE}",
        "website_app",
        "前台購物網站x",
        "pos",
    ],
    "city": [
        None,
        " ",
        "台北市",
        "臺北市",
        "新北市台北市",
        "上海市",
        "12新竹縣",
        "𠮷𠮷𠮷𠮷市",
        "１２市",
        "Tokyo",
        "台東縣",
        "高雄市",
        "台中市",
        "嘉義市",
        "金門縣",
        "彰化縣",
    ],
    "full_address": [
        None,
        "台北市中山區市民大道",
        f"新竹縣{WIDE_SPACE}竹北市光明路",
        "台東縣台東市",
        "板橋區文化路",
        "１２區",
        "Tokyo",
    ],
}
LINE_VALUES = {
    "line_price": ["100", "250.75", "6000", "-20.25", "0", "x", None],
    "quantity": ["1"] * 6 + ["2", "0", "0.5", "-1", "500", "1001", None],
    "sku": ["R", "S", "T", None, ""],
}
PRODUCTS = [
    *["Ring", "Ring ", "Chain", "Stone", "𠮷", "￮"] * 4,
    None,
    "",
    "禮盒",
    "1元下單專區",
    "長" * 50 + "a",
    "長" * 50 + "b",
]
BOUNDARY_DAYS = [1, 2, 7, 8, 29, 30, 31, 60, 61, 90, 91, 119, 180, 181, 365, 366, 367]


def _random_timestamp(rng: random.Random, eod: datetime) -> datetime:
    if rng.random() < 0.5:
        return eod - timedelta(
            days=rng.choice(BOUNDARY_DAYS), seconds=rng.choice([-1, 0, 1])
        )
    return eod - timedelta(
        days=rng.choice([1, 3, 20, 120, 480]) * rng.random() // 0.25 * 0.25, hours=1
    )


def _written(rng: random.Random, timestamp: datetime) -> str | None:
    formatted = [f"{timestamp:%Y-%m-%d %H:%M:%S}"] * 20 + [
        f"\t{timestamp:%Y/%m/%d %H:%M} ",
        f"{timestamp:%Y-%m-%d}",
    ]
    return rng.choice([*formatted, f"{timestamp:%Y-%m-%dT%H:%M:%S}", None])


def _make_export_lines(
    rng: random.Random, eod: datetime, num_orders: int
) -> list[dict]:
    rows = []
    for number, order_ts in enumerate(
        sorted(_random_timestamp(rng, eod) for _ in range(num_orders))
    ):
        header = {name: rng.choice(values) for name, values in HEADER_VALUES.items()}
        referenced_ids = [
            order_id(max(0, number - rng.randrange(-1, 12)))[1:]
            for _ in range(rng.randrange(4))
        ]
        header |= {
            "order_id": order_id(number),
            "order_note": "改單#".join(referenced_ids) + rng.choice(["", "9"]),
            "admin_note": rng.choice([None, "１" * 17, *referenced_ids]),
            "email": rng.choice(
                [None, " ", "none@shop.test", f" U{rng.randrange(300)}@Mail.test"]
            ),
            "phone": rng.choice([None, "n/a", "0", None, f"09-{rng.randrange(300)}"]),
        }
        one_off_products = [f"Gem {number}"] * (number % 9 == 0)
        for product in (
            rng.sample(PRODUCTS, rng.choice([1, 1, 2, 3, 6])) + one_off_products
        ):
            variant = rng.choice([None, "", "S"])
            for source_file in rng.choices(FILE_NAMES, k=rng.choice([1, 1, 2, 3])):
                overrides = {
                    name: rng.choice(values)
                    for name, values in HEADER_VALUES.items()
                    if rng.random() < 0.1
                }
                line_ts = (
                    _random_timestamp(rng, eod) if rng.random() < 0.08 else order_ts
                )
                fields = {
                    "product_name": product,
                    "variant": variant,
                    "order_date": _written(rng, line_ts),
                }
                line_values = {
                    name: rng.choice(values) for name, values in LINE_VALUES.items()
                }
                rows.append(
                    header
                    | overrides
                    | fields
                    | line_values
                    | {"source_file": source_file}
                )

    # The latest dates are on rows that get dropped: one has no order ID, and a later file supersedes the other.
    future_ts = f"{eod + timedelta(days=40)}"
    latest_ts = f"{eod - timedelta(minutes=5)}"
    rows += [
        {"source_file": "b.csv", "order_id": "", "order_date": future_ts},
        {"source_file": "b.csv", "order_id": "#late", "order_date": future_ts},
        {
            "source_file": "A.xlsx",
            "order_id": "#late",
            "order_date": latest_ts,
            "payment_status": "未付款",
        },
    ]
    rng.shuffle(rows)
    return [row | {"row_id": 3 * position} for position, row in enumerate(rows)]


def _make_plan_files(report_month: date) -> dict[str, str]:
    this_month = f"{report_month:%Y-%m}"
    last_month = f"{add_months(report_month, -1):%Y-%m}"
    quota_holders = [
        {
            "id": "market",
            "name": "Old name",
            "match_type": "source",
            "match_value": "直播",
        },
        {
            "id": "market",
            "name": "Market",
            "match_type": "source",
            "match_value": "蝦皮",
        },
        {
            "id": "desk",
            "name": 7,
            "match_type": "keyword",
            "match_value": "^客服|R[23]",
            "note": "both desks",
        },
        {"id": "broken", "match_type": "keyword", "match_value": "a("},
        {"id": "blank", "match_type": "keyword", "match_value": ""},
        {"id": "other", "match_type": "region", "match_value": "高屏"},
        {"id": 5},
    ]
    current = {
        "_default_monthly": 400_000.9,
        "monthly": {this_month: 90_000_000, last_month: 0, "soon": 1},
        "quota_holders": quota_holders,
        "quotas": {
            last_month: {"market": 1000, "desk": -5, "gone": 3, "blank": "9"},
            this_month: {"desk": 30_000.5},
        },
    }
    legacy = {
        "_default": 7,
        "_default_monthly": None,
        last_month: -80_000,
        this_month: "5",
    }
    return {
        "plan.json": json.dumps(current),
        "old.json": json.dumps(legacy),
        "list.json": "[1]",
        "cut.json": '{"a":',
    }


def make_messy_shop(
    report_day: date, seed: int = 0, num_orders: int = 450
) -> dict[str, list[dict]]:
    """Generate input tables whose latest line, after cleaning and deduplication, falls on `report_day`."""
    rng = random.Random(seed)
    eod = datetime.combine(report_day, time(23, 59, 59))
    month = report_day.replace(day=1)
    archived_lines = [
        {
            "order_id": order_id(number),
            "order_month": (archived_month := add_months(month, -rng.choice([2, 3]))),
            "order_ts": datetime.combine(archived_month, time(12)),
            "order_total": rng.choice([None, Decimal(2000), Decimal("-5.50")]),
            **{
                name: rng.choice(HEADER_VALUES[name])
                for name in ("order_status", "payment_status")
            },
        }
        for number in range(0, num_orders, 2)
    ]
    listing = [*FILE_NAMES[1:], "export_20240101_to_20240130_20240201_090000.xlsx"]
    return {
        "export_lines": _make_export_lines(rng, eod, num_orders),
        "export_files": [
            {"file_name": name, "modified_at": eod + timedelta(rng.choice([-9, 2]))}
            for name in listing
        ],
        "archived_lines": archived_lines,
        "plan_files": files(_make_plan_files(month)),
    }


def make_skewed_shop(report_day: date) -> dict[str, list[dict]]:
    """Generate the messy shop with data skew: two full-catalogue bulk orders, one referenced by many notes."""
    tables = make_messy_shop(report_day, seed=6)
    rows = tables["export_lines"]
    catalogue = sorted({row.get("product_name") for row in rows} - {None}) + [
        f"Bead {n}" for n in range(250)
    ]
    for row in rows[::3]:
        row["admin_note"] = order_id(9000)
    for number, days_ago in ((9000, 10), (9001, 0)):
        for product, status in itertools.product(catalogue, ["done", "取消"]):
            header = {
                "order_id": order_id(number),
                "order_date": f"{report_day - timedelta(days_ago)}",
            }
            customer = {
                "customer_id": "big",
                "campaign": "客服/R1/台北",
                "order_note": order_id(9000),
                "order_total": "9",
            }
            line_item = {
                "product_name": product,
                "variant": status,
                "sku": "S",
                "line_price": "1.5",
                "quantity": "1",
            }
            metadata = {
                "source_file": "b.csv",
                "row_id": -len(rows),
                "order_status": status,
            }
            rows.append(header | customer | line_item | metadata)
    return tables
