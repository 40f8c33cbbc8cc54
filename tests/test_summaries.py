"""Tests for persisted summaries: which months an incremental refresh rebuilds, and that it matches a full recompute."""

from datetime import date

import pytest

from orderloom import Rules, StoredShop
from orderloom.jobs import daily, monthly
from orderloom.jobs.upsert import upsert_lines
from orderloom.plans.definitions import has_definition
from orderloom.schema import HEADER_COLUMNS
from orderloom.sources import storage
from orderloom.sources.month_table import MonthTable
from orderloom.sources.tables import load_shop_with_plan
from orderloom.summaries import Summaries
from tests.messy_shop import make_messy_shop
from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_matches_definition,
    line,
    order_id,
    make_shop,
    collect_sorted_rows,
    write_data_folder,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2026, month, 1) for month in range(1, 5))


@pytest.fixture
def lines(spark, tmp_path):
    """Create a lines table where order 1 has its header in January and another line in February."""
    lines_table = MonthTable.of_lines(spark, str(tmp_path / "lines"))
    rows = [
        line(1, "2026-01-31", 10),
        line(1, "2026-02-01", 20, "Box"),
        line(2, "2026-02-02"),
        line(3, "2026-03-03"),
    ]
    lines_table.replace(
        make_shop(spark, [row | {"customer_id": "a"} for row in rows]).lines
    )
    return lines_table


def upsert(lines_table: MonthTable, file_name: str, *rows: dict) -> None:
    incoming_df = make_shop(
        lines_table.spark, [row | {"source_file": file_name} for row in rows]
    ).lines
    upsert_lines(
        lines_table, incoming_df, storage.new_folder(lines_table.spark, "upsert")
    )


def refresh_and_verify_summaries(lines_table: MonthTable, **shop_kwargs) -> set[date]:
    """Prepare a report, verify its summaries against the source lines, and return the rebuilt months."""
    shop = StoredShop(lines_table, **shop_kwargs)
    prepared_shop = shop.prepared(storage.new_folder(lines_table.spark, "report"))
    assert collect_sorted_rows(
        prepared_shop.order_summaries(*HEADER_COLUMNS)
    ) == collect_sorted_rows(shop.order_summaries(*HEADER_COLUMNS))
    assert collect_sorted_rows(prepared_shop.customers) == collect_sorted_rows(
        shop.customers
    )
    assert collect_sorted_rows(prepared_shop.line_customers) == collect_sorted_rows(
        shop.line_customers
    )
    assert (prepared_shop.clock, prepared_shop.last_sale_day()) == (
        shop.clock,
        shop.last_sale_day(),
    )
    return prepared_shop.rebuilt


def test_rebuilds_only_changed_months_even_when_order_spans_two_months(lines):
    assert (
        refresh_and_verify_summaries(lines) == {JANUARY, FEBRUARY, MARCH}
        and Summaries(lines).refresh() == set()
    )
    upsert(lines, "b.csv", line(2, "2026-02-02", 5))
    assert refresh_and_verify_summaries(lines) == {FEBRUARY}
    upsert(lines, "c.csv", line(1, "2026-01-31", order_status="取消"))
    assert refresh_and_verify_summaries(lines) == {JANUARY, FEBRUARY}
    upsert(lines, "d.csv", line(3, "2026-04-01", order_status="取消"))
    assert refresh_and_verify_summaries(lines) == {MARCH, APRIL}
    upsert(lines, "e.csv", line(2, "2026-04-02", 7, "Box"))
    assert refresh_and_verify_summaries(lines) == {FEBRUARY, APRIL}


def test_deductions_reflect_change_in_another_month_without_rescanning_notes(
    spark, lines, capsys
):
    def prepare_shop():
        return StoredShop(lines).prepared(storage.new_folder(spark, "report"))

    item_fields = {"sku": "S", "line_price": 600}
    reentered_line = line(
        6,
        "2026-03-02",
        900,
        campaign="客服",
        admin_note=f"replaces {order_id(5)}",
        **item_fields,
    )
    upsert(lines, "b.csv", line(5, "2026-02-20", **item_fields), reentered_line)
    assert collect_sorted_rows(prepare_shop().deductions) == []
    upsert(lines, "c.csv", line(5, "2026-02-20", order_status="取消", **item_fields))
    shop = prepare_shop()
    assert collect_sorted_rows(shop.deductions) == [
        (order_id(6), 600)
    ] and shop.rebuilt == {FEBRUARY}

    shop.linked_lines.explain("formatted")
    (scan_schema,) = [
        plan_line
        for plan_line in capsys.readouterr().out.splitlines()
        if "ReadSchema" in plan_line and "sku" in plan_line
    ]
    assert "_note" not in scan_schema


def test_detects_lines_removed_from_month_after_interrupted_refresh(
    spark, lines, monkeypatch
):
    Summaries(lines).refresh()
    lines.replace(make_shop(spark, [line(4, "2026-04-04")]).lines, [FEBRUARY])
    original_write_text = storage.write_text

    def interrupt_before_commit(session, path, text):
        if path.endswith("_sources.json") and "unknown" not in text:
            raise InterruptedError
        original_write_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_text", interrupt_before_commit)
        Summaries(lines).refresh()
    upsert(lines, "b.csv", line(4, "2026-03-04"))
    assert refresh_and_verify_summaries(lines) == {JANUARY, FEBRUARY, MARCH, APRIL}


def test_custom_statuses_and_earlier_as_of_date_bypass_default_summaries(
    spark, lines, tmp_path
):
    upsert(lines, "b.csv", line(3, "2026-03-03", order_status="void"))
    Summaries(lines).refresh()
    assert refresh_and_verify_summaries(
        lines, rules=Rules(cancelled_statuses=("void",))
    ) == {JANUARY, FEBRUARY, MARCH}
    assert StoredShop(lines, as_of=FEBRUARY).prepared(str(tmp_path)).orders.count() == 1
    assert (
        refresh_and_verify_summaries(
            MonthTable.of_lines(spark, str(tmp_path / "nothing"))
        )
        == set()
    )


def test_reports_rebuild_only_upserted_month_and_match_sql_definitions(spark, tmp_path):
    tables = make_messy_shop(date(2025, 3, 19), seed=3)
    lines_table = MonthTable.of_lines(spark, str(tmp_path / "lines"))
    lines_table.use_buckets(2)
    lines_table.replace(make_shop(spark, tables["export_lines"]).lines)
    Summaries(lines_table).refresh()
    versions_before = [summary.versions() for summary in Summaries(lines_table).tables]

    late_row = line(987_654, "2025-02-14", 77_000, customer_id="late") | {
        "source_file": "late.csv",
        "row_id": 10**9,
    }
    upsert(lines_table, "late.csv", late_row)
    data_dir = write_data_folder(
        tmp_path, **tables | {"export_lines": [*tables["export_lines"], late_row]}
    )
    shop = StoredShop(lines_table, load_shop_with_plan(spark, data_dir).plan)
    archive_path = str(tmp_path / "archive")
    dashboard = daily.run_daily_report(
        shop,
        MonthTable.of_archive(spark, archive_path),
        str(tmp_path),
        DEFAULT_TIMESTAMP,
    )
    review = monthly.monthly_review(shop, str(tmp_path), DEFAULT_TIMESTAMP)

    for summary, versions in zip(Summaries(lines_table).tables, versions_before):
        assert {
            month for month, _ in summary.versions().items() ^ versions.items()
        } == {date(2025, 2, 1)}
    current_month_filter = "order_month = '2025-03-01'"
    closed_months_filter = "order_month IN ('2025-01-01', '2025-02-01')"
    dashboard_filters = {
        "source_mix": current_month_filter,
        "time_distribution": current_month_filter,
        "unpaid_orders": "ranking <= 10",
    }
    for report, section_filters in (
        (dashboard, dashboard_filters),
        (review, dict.fromkeys(monthly.MONTH_METRICS, closed_months_filter)),
    ):
        for name in filter(has_definition, report.schemas):
            assert_matches_definition(
                report.table(name).toArrow(),
                data_dir,
                name,
                section_filters.get(name, "true"),
            )
