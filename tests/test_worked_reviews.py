"""Test monthly, quarterly and audit metrics against hand-calculated results for small datasets."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom import SalesPlan
from orderloom.operators import (
    agents,
    audit,
    channels,
    customers,
    distributions,
    geography,
    revenue,
    segments,
    targets,
)
from orderloom.operators.revisions import revenue_revisions
from orderloom.shop import PreparedShop
from tests.support import (
    line,
    order_id,
    raw_rows,
    make_shop,
    table,
    collect_sorted_rows,
)

AMY, BEN = "業務/Amy", "客服/Ben"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2026, month, 1) for month in (1, 2, 3, 4))
MARCH_FILTER = "order_month = DATE '2026-03-01'"
DA_AN_ADDRESS = {"city": "台北市", "full_address": "台北市大安區1號"}
STONE_ITEM = {"sku": "S", "line_price": 2500}

# Order 5 re-enters cancelled order 9, so Ben is credited 3,500 of its 6,000. The report date is Wednesday, April 8.
ROWS = [
    line(1, "2025-04-03 10:00", 1000, customer_id="a"),
    line(2, "2025-06-30 10:00", 3000),
    line(3, "2026-01-05 23:00", 2000, customer_id="b", campaign=AMY),
    line(
        9,
        "2026-03-01 09:00",
        2500,
        "Stone",
        customer_id="c",
        order_status="取消",
        **STONE_ITEM,
    ),
    line(
        4,
        "2026-03-02 10:00",
        "15000.50",
        customer_id="a",
        campaign=AMY,
        **DA_AN_ADDRESS,
    ),
    line(
        4,
        "2026-03-02 10:00",
        "15000.50",
        "Chain",
        customer_id="a",
        campaign=AMY,
        **DA_AN_ADDRESS,
    ),
    line(
        5,
        "2026-03-03 00:30",
        6000,
        "Stone",
        customer_id="c",
        campaign=BEN,
        order_note=order_id(9),
        **STONE_ITEM,
    ),
    line(6, "2026-03-10 13:00", 4999, customer_id="c", campaign=AMY, city="台北市"),
    line(7, "2026-03-14 12:00", -1000, city="臺北市"),
    line(8, "2026-04-01 23:59", 3000, customer_id="b", campaign=BEN),
    line(10, "2026-04-07 14:00", 500, customer_id="d", campaign=AMY),
    line(
        11,
        "2026-04-08 13:00",
        9000,
        customer_id="e",
        campaign=AMY,
        payment_status="未付款",
    ),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    source_shop = make_shop(
        spark, ROWS, plan=SalesPlan.parse('{"_default": 50000, "2026-04": 5100}')
    )
    return PreparedShop(source_shop, str(tmp_path_factory.mktemp("prepared")))


def collect_march_rows(df) -> list[tuple]:
    return collect_sorted_rows(df.filter(MARCH_FILTER).drop("order_month"))


def test_agent_scorecard(shop):
    assert collect_march_rows(agents.agent_scorecard(shop)) == [
        (BEN, 2, 3500, 1, 1, 1, 3500, 3500, 3500, 3500, 0, 0.0, 1.0, 1, 0, 1.0),
        (AMY, 1, 19999, 2, 2, 1, 9999, 15000, 4999, 9999, 1, 50.0, 1.5, 1, 1, 0.5),
    ]


def test_agent_time_profile(shop):
    profile = collect_march_rows(agents.agent_time_profile(shop))
    assert len(profile) == 2 * 31
    assert [row[1:] for row in profile if row[0] == AMY and (row[3] or row[4])] == [
        ("hour", 10, 1, True),
        ("hour", 13, 1, False),
        ("weekday", 0, 1, True),
        ("weekday", 1, 1, False),
    ]


def test_agent_leaderboards(shop):
    assert collect_sorted_rows(agents.agent_leaderboards(shop, count=1)) == [
        ("last_24h", AMY, 1, 500, 1, 1, 500, 1),
        ("last_quarter", AMY, 1, 21999, 3, 3, 7333, 2),
        ("last_week", BEN, 1, 3000, 1, 1, 3000, 1),
        ("mtd", BEN, 1, 3000, 1, 1, 3000, 1),
        ("mtd", AMY, 2, 500, 1, 1, 500, 1),
    ]


def test_previous_quarter_agents(shop):
    assert collect_sorted_rows(agents.previous_quarter_agents(shop)) == [
        (JANUARY, 1, AMY, 21999, 3, 2),
        (JANUARY, 2, BEN, 3500, 1, 1),
    ]


def test_month_summary(shop):
    assert collect_march_rows(targets.month_summary(shop)) == [
        (31, 24999, 4, 6249, 2, 1, 1, 50.0, 2.0, 5499, 15000, 50000, 50.0)
    ]


def test_source_mix(shop):
    assert collect_march_rows(channels.source_mix(shop)) == [
        ("業務推薦", 1, 3, 2, 25999, 104.0, 8666, 1, 50.0),
        ("直接/官網", 2, 1, 0, -1000, -4.0, -1000, 0, 0.0),
    ]


def test_customer_trend(shop):
    # The recent period starts at the last second of March 10, so orders 3 to 6 fall in the prior period.
    assert collect_sorted_rows(customers.customer_trend(shop)) == [
        ("prior", 1, 1, 1, 0, 9333, 6999, 66.7, 33.3),
        ("recent", 3, 2, 1, 1, 2500, 833, 50.0, 0.0),
    ]


def test_cohort_retention(shop):
    cohorts = collect_sorted_rows(customers.cohort_retention(shop))
    assert [row[1:] for row in cohorts if row[0] == JANUARY] == [
        (0, 1, 1, 100.0, 2000),
        (1, 1, 0, 0.0, 0),
        (2, 1, 0, 0.0, 0),
        (3, 1, 1, 100.0, 3000),
    ]
    assert len(cohorts) == 13 + 4 + 2 + 1


def test_monthly_rfm_segment_transitions(shop):
    # At the end of March, customers c, a and b have recencies of 21, 29 and 85 days and scores of 1.55, 3.05 and 0.6.
    assert collect_march_rows(segments.monthly_rfm_moves(shop)) == [
        ("inactive", "忠實客戶", 1),
        ("inactive", "關注中", 1),
        ("潛在忠實", "流失", 1),
    ]


def test_previous_quarter(shop):
    total, *months = collect_sorted_rows(revenue.previous_quarter(shop))
    assert total == (None, 26999, 5, 2, 1, 66.7, AMY, 21999)
    assert months == [
        month + (None,) * 5
        for month in ((JANUARY, 2000, 1), (FEBRUARY, 0, 0), (MARCH, 24999, 4))
    ]


def test_quarter_to_date(shop):
    expected = (date(2026, 4, 7), APRIL, 7, 91, 3500, 2, 1000, 1, 4000, 2, 250.0, 87.5)
    assert collect_sorted_rows(revenue.quarter_to_date(shop)) == [expected]


def test_city_town_drilldown(shop):
    assert collect_march_rows(geography.city_town_drilldown(shop)) == [
        ("台北市", None, 1, 2, 2, 19999, 9999),
        ("台北市", "大安區", 1, 1, 1, 15000, 15000),
        ("臺北市", None, 2, 1, 0, -1000, -1000),
    ]


def test_spend_bands(shop):
    assert collect_march_rows(distributions.spend_bands(shop)) == [
        (1, 1, 0, 0, 0, 0),
        (2, 1, 1, 4999, 4999, 1),
        (3, 1, 1, 6000, 6000, 1),
        (4, 1, 1, 15000, 15000, 1),
        (5, 0, 0, 0, 0, 0),
    ]


def test_peak_hours_tie_resolves_to_earliest_window(shop):
    # Weekday orders in the last 90 days were placed during hours 10, 0, 13, 23 and 14.
    assert collect_sorted_rows(distributions.peak_order_hours(shop)) == [
        ("weekday", 5, 13, 15, 2, 40.0, 8, 9),
        ("weekend", 1, None, None, None, None, None, None),
    ]


def test_peak_hours_window_wraps_past_midnight(spark):
    saturday_shop = make_shop(
        spark,
        [
            line(order_number, f"2026-04-04 {hour:02}:00")
            for order_number, hour in enumerate([23, 0, 0, 5, 6])
        ],
    )
    assert collect_sorted_rows(distributions.peak_order_hours(saturday_shop))[1] == (
        "weekend",
        5,
        23,
        1,
        3,
        60.0,
        18,
        19,
    )


def test_open_day_projection(shop):
    projected = collect_sorted_rows(targets.open_day_projection(shop))
    assert [row[0] for row in projected] == [
        *(date(2026, 4, day) for day in range(8, 31)),
        date(2026, 5, 1),
    ]
    assert projected[0][1:] == (
        date(2026, 4, 8),
        3500,
        5100,
        500,
        23,
        5142,
        100.8,
        -79.4,
        True,
    )
    assert projected[1][5:] == projected[-1][5:] == (
        22,
        5071,
        99.4,
        -79.7,
        False,
    ) and projected[-2][5:7] == (1, 3571)


def test_backdated_mtd_excludes_later_lines_but_applies_status_updates(spark):
    late_updates = [
        line(4, "2026-03-20", 1, customer_id="a"),
        line(5, "2026-03-03", 6000, "Stone", order_status="取消"),
    ]
    backdated_shop = make_shop(spark, ROWS + late_updates, as_of=date(2026, 3, 12))
    assert collect_sorted_rows(targets.mtd_kpi(backdated_shop)) == [
        (date(2026, 3, 12), 4_500_000, 19999, 2, 9999, 9999, 0.4, 1, 1, 0)
    ]


# b.xlsx arrives first but takes precedence over a.csv. d.xlsx is missing from the file listing.
FILE_MODIFIED_TIMES = {
    "b.xlsx": datetime(2026, 3, 5, 12),
    "a.csv": datetime(2026, 3, 9),
    "c.xlsx": datetime(2026, 4, 2),
    "e.csv": datetime(2026, 4, 3),
}
ORDER_VERSIONS = [
    line(
        1,
        "2026-03-01 18:00",
        "100.50",
        customer_id="x",
        source_file="b.xlsx",
        payment_status="paid",
    ),
    line(
        2,
        "2026-03-02",
        200,
        customer_id="y",
        source_file="b.xlsx",
        payment_status="未付款",
    ),
    line(
        1,
        "2026-03-01 18:00",
        999,
        customer_id="x",
        source_file="a.csv",
        order_status="取消",
    ),
    line(3, "2026-02-10", 30, customer_id="x", source_file="a.csv"),
    line(None, "2026-02-10", source_file="a.csv"),
    line(
        2,
        "2026-03-02",
        "200.50",
        customer_id="y",
        source_file="c.xlsx",
        payment_status="paid",
    ),
    line(
        3, "2026-02-10", 30, customer_id="x", source_file="c.xlsx", order_status="取消"
    ),
    line(4, "2026-03-04", 7, customer_id="x", source_file="d.xlsx"),
]


@pytest.fixture
def listing(spark):
    return table(
        spark,
        "export_files",
        [
            {"file_name": name, "modified_at": mtime}
            for name, mtime in FILE_MODIFIED_TIMES.items()
        ],
    )


def test_ingest_audit(spark, listing):
    march_1 = datetime(2026, 3, 1, 18)
    march_2 = datetime(2026, 3, 2)
    march_4 = datetime(2026, 3, 4)
    assert collect_sorted_rows(
        audit.ingest_audit(make_shop(spark, ORDER_VERSIONS), listing)
    ) == [
        (None, 8, 1, 4, 4, 2, 3, 2, march_1, march_4, 0, 0),
        ("a.csv", 3, 1, 0, 0, 0, 0, 0, None, None, None, None),
        ("b.xlsx", 2, 0, 1, 1, 0, 1, 1, march_1, march_1, None, None),
        ("c.xlsx", 2, 0, 2, 2, 1, 1, 1, march_2, march_2, None, None),
        ("d.xlsx", 1, 0, 1, 1, 1, 1, 1, march_4, march_4, None, None),
        ("e.csv", 0, 0, 0, 0, 0, 0, 0, None, None, None, None),
    ]


def test_order_status_changes(spark, listing):
    assert collect_sorted_rows(
        audit.order_status_changes(raw_rows(spark, ORDER_VERSIONS), listing)
    ) == [
        (order_id(1), "a.csv", FILE_MODIFIED_TIMES["a.csv"], "sale", "cancelled", 7),
        (order_id(2), "c.xlsx", FILE_MODIFIED_TIMES["c.xlsx"], "unpaid", "sale", 31),
        (order_id(3), "c.xlsx", FILE_MODIFIED_TIMES["c.xlsx"], "sale", "cancelled", 51),
    ]


def test_restatement_delta(spark):
    stored_orders = [
        (1, Decimal("100.50"), None),
        (2, Decimal(200), "未付款"),
        (5, None, None),
    ]
    archived_rows = [
        {
            "order_id": order_id(order_number),
            "order_month": MARCH,
            "order_total": total,
            "payment_status": status,
        }
        for order_number, total, status in stored_orders
    ]
    assert collect_march_rows(
        audit.restatement_delta(
            make_shop(spark, ORDER_VERSIONS),
            table(spark, "archived_lines", archived_rows),
        )
    ) == [
        (order_id(2), "unpaid", "sale", 0, 200.5, 1, 1, 200.5),
        (order_id(4), "absent", "sale", 0, 7, 0, 1, 7),
        (order_id(5), "sale", "absent", 0, 0, 1, 0, 0),
    ]


def test_revenue_revisions(spark, listing):
    assert collect_sorted_rows(
        revenue_revisions(raw_rows(spark, ORDER_VERSIONS), listing)
    ) == [
        (date(2026, 3, 5), MARCH, 100, 1, 1, 1, None),
        (date(2026, 3, 9), FEBRUARY, 30, 1, 1, 1, None),
        (date(2026, 3, 9), MARCH, 100, 1, 1, 0, 0),
        (date(2026, 4, 2), FEBRUARY, 0, 0, 0, 0, -30),
        (date(2026, 4, 2), MARCH, 301, 2, 2, 2, 201),
        (date(2026, 4, 3), FEBRUARY, 0, 0, 0, 0, 0),
        (date(2026, 4, 3), MARCH, 301, 2, 2, 2, 0),
    ]
