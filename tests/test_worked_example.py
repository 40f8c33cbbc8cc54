"""Test metrics and their options against hand-calculated results for a seven-order shop."""

from datetime import date

import pytest

from orderloom import Rules, SalesPlan, Shop
from orderloom.operators import (
    baskets,
    customers,
    follow_up,
    products,
    revenue,
    segments,
    targets,
)
from orderloom.shop import PreparedShop
from orderloom.sources.month_table import MonthTable
from tests.support import line, order_id, make_shop, collect_sorted_rows

PLAN = SalesPlan.parse("""{"_default_monthly": 90000, "monthly": {"2026-05": 100000},
        "quota_holders": [{"id": "market", "match_type": "source", "match_value": "蝦皮"},
                          {"id": "chat", "match_type": "keyword", "match_value": "LineOA"}],
        "quotas": {"2026-05": {"market": 0, "chat": 12000}}}""")
MAY = "order_month = DATE '2026-05-01'"


def item(
    order_number, order_date, total, customer_id, product, price, quantity=1, **cells
):
    product_fields = {"sku": product[0:3], "line_price": price, "quantity": quantity}
    return line(
        order_number,
        order_date,
        total,
        product,
        customer_id=customer_id,
        **product_fields,
        **cells
    )


REENTERED_ORDER_FIELDS = {"campaign": "客服/R1/台北", "admin_note": order_id(2)}
ROWS = [
    item(1, "2025-05-08 10:00", 4000, "c1", "Ring", 4000),
    item(2, "2026-04-20 09:00", 6000, "c2", "Stone", 6000),
    item(3, "2026-04-25 21:00", 2000, "c3", "Chain", 2000),
    item(4, "2026-05-02 14:00", 10000, "c2", "Stone", 6000, **REENTERED_ORDER_FIELDS),
    item(4, "2026-05-02 14:00", 10000, "c2", "Setting", 4000, **REENTERED_ORDER_FIELDS),
    item(5, "2026-05-09 23:30", 3000, "c1", "Chain", 1500, 2, campaign="lineoa_may"),
    item(6, "2026-05-09 08:00", 5000, "c4", "Ring", 5000, payment_status="未付款"),
    item(7, "2026-05-10 12:00", 1200, None, "1元下單專區", 1, 1200),
    item(2, "2026-04-20 09:00", 6000, "c2", "Stone", 6000, order_status="已取消"),
]


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop(spark, ROWS, plan=PLAN)


@pytest.mark.parametrize("kind", ["exports", "stored", "prepared"])
def test_mtd_metrics_match_across_shop_types(spark, shop, tmp_path, kind):
    if kind == "stored":
        table = MonthTable.of_lines(spark, str(tmp_path))
        table.replace(shop.lines)
        shop = Shop(table.read(), PLAN)
    elif kind == "prepared":
        shop = PreparedShop(shop, str(tmp_path))
    assert collect_sorted_rows(targets.mtd_kpi(shop)) == [
        (date(2026, 5, 10), 100000, 14200, 3, 4733, 3000, 14.2, 1, 1, 4000)
    ]
    assert collect_sorted_rows(targets.run_rate_projection(shop))[0][3:] == (
        4200,
        21,
        26800,
        26.8,
        1240.0,
        "low",
    )


def test_as_of_date_excludes_later_orders(spark):
    shop = make_shop(spark, ROWS, plan=PLAN, as_of=date(2026, 5, 8))
    assert collect_sorted_rows(
        targets.mtd_kpi(shop), "report_day", "rev", "orders"
    ) == [(date(2026, 5, 8), 10000, 1)]
    assert collect_sorted_rows(
        revenue.week_comparison(shop).filter("period = 'this_week'"), "orders"
    ) == [(0,)]


def test_projection_can_include_today_in_remaining_days(shop):
    assert collect_sorted_rows(
        targets.run_rate_projection(shop, date(2026, 5, 10)),
        "days_left",
        "projected_rev",
    ) == [(22, 27400)]


def test_target_gap(shop):
    gap = targets.target_gap(shop).first()
    assert (gap.remaining, gap.daily_needed, gap.on_track) == (85800, 4085, False)
    assert (gap.recovery_potential, gap.recovery_pct) == (3000, 3.5)


def test_quota_attainment(shop):
    quotas = collect_sorted_rows(
        targets.quota_attainment(shop).filter(MAY),
        "holder_id",
        "rev",
        "achievement_pct",
    )
    assert quotas == [("chat", 3000, 25.0), ("market", 0, None)]


def test_month_growth(shop):
    assert collect_sorted_rows(
        revenue.month_growth(shop).filter(MAY), "mom_pct", "yoy_pct"
    ) == [(610.0, 255.0)]


def test_latest_order_is_excluded_from_trailing_24h_but_included_in_feed(shop):
    assert collect_sorted_rows(revenue.trailing_24h(shop), "period", "rev") == [
        ("last_24h", 3000),
        ("last_year", 0),
    ]
    assert collect_sorted_rows(follow_up.recent_order_feed(shop), "order_id") == [
        (order_id(7),)
    ]


def test_unpaid_orders(shop):
    assert collect_sorted_rows(
        follow_up.unpaid_orders(shop), "order_id", "hours_waiting", "days_waiting"
    ) == [(order_id(6), 39, 1)]


@pytest.mark.parametrize(("price_basis", "chain_rev"), [("unit", 3000), ("line", 1500)])
def test_product_revenue_uses_price_basis_and_placeholders_count_as_one_unit(
    shop, price_basis, chain_rev
):
    top_products = (
        products.top_products_mtd(shop, price_basis=price_basis)
        .filter("ranked_by = 'units'")
        .collect()
    )
    assert (top_products[0].product_name, top_products[0].rev) == ("Chain", chain_rev)
    assert {row.product_name: row.units for row in top_products}["1元下單專區"] == 1


def test_dormant_products_and_pairs(shop):
    assert collect_sorted_rows(
        products.dormant_products(shop), "product_name", "idle_days"
    ) == [("Ring", 367)]
    assert collect_sorted_rows(baskets.product_pairs(shop)) == [
        (1, "Setting", "Stone", 1)
    ]


def test_first_and_repeat_order_metrics(shop):
    assert collect_sorted_rows(customers.first_vs_repeat_order(shop)) == [
        ("first", 3, 5333, 4000),
        ("repeat", 1, 3000, 3000),
    ]
    assert collect_sorted_rows(
        customers.repurchase_intervals(shop).filter("customers > 0")
    ) == [("181+", 1, 100, 366, 366, 33)]


def test_rfm_scores_at_line_and_order_grain(shop):
    line_grain_scores = collect_sorted_rows(segments.rfm_scores(shop).drop("score"))
    assert line_grain_scores == [
        ("c1", 1, 2, 7000, 0, 1),
        ("c2", 8, 2, 20000, 1, 2),
        ("c3", 15, 1, 2000, 2, 0),
    ]
    assert collect_sorted_rows(
        segments.rfm_scores(shop, "order"), "customer_id", "frequency", "monetary"
    )[1] == ("c2", 1, 10000)


def test_agent_revenue_includes_only_upsell(shop):
    assert collect_sorted_rows(
        shop.agent_orders, "order_id", "deduction", "agent_revenue"
    ) == [(order_id(4), 6000, 4000)]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (Rules(), {10: 600, 11: 600, 16: 1200}),
        (Rules(deduct_every_mention=False), {10: 600, 11: 600, 16: 600}),
        (Rules(service_rep_words=()), {}),
    ],
)
def test_reentered_order_deduction_rules(spark, rules, expected):
    def make_reentered_line(
        order_number, order_date, referenced_orders, product="Stone"
    ):
        note = " ".join(map(order_id, referenced_orders))
        return item(
            order_number,
            order_date,
            900,
            "c",
            product,
            "600.99",
            campaign="客服",
            order_note=note,
        )

    rows = [
        item(1, "2026-03-01 12:00", 500, "c", "Stone", 500, order_status="取消"),
        item(2, "2026-03-01 12:00", 500, "c", "Stone", 500),
        make_reentered_line(10, "2026-03-01 12:00:00", [1]),
        make_reentered_line(11, "2026-04-01 11:59:59", [1]),
        make_reentered_line(12, "2026-04-01 12:00:00", [1]),
        make_reentered_line(13, "2026-03-01 11:59:59", [1]),
        make_reentered_line(14, "2026-03-02", [2, 14, 99]),
        make_reentered_line(15, "2026-03-02", [1], product="Ring"),
        make_reentered_line(16, "2026-03-02", [1, 1]),
    ]
    deductions = dict(make_shop(spark, rows, rules=rules).deductions.collect())
    assert deductions == {
        order_id(order_number): amount for order_number, amount in expected.items()
    }


@pytest.mark.parametrize(
    ("rev", "confidence"),
    [(1000, "high"), (999, "medium"), (850, "medium"), (849, "low")],
)
def test_confidence_boundaries(spark, rev, confidence):
    shop = make_shop(
        spark, [line(1, "2026-04-10", rev)], plan=SalesPlan.parse('{"_default": 3000}')
    )
    assert targets.run_rate_projection(shop).first().confidence == confidence


@pytest.mark.parametrize(
    "metric",
    [
        targets.mtd_kpi,
        revenue.week_comparison,
        follow_up.unpaid_orders,
        segments.rfm_scores,
    ],
)
def test_daily_metrics_are_empty_without_valid_lines(spark, metric):
    assert metric(
        make_shop(spark, [line(1, "soon"), line(None, "2026-05-01")])
    ).isEmpty()
