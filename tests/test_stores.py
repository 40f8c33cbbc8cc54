"""Tests for processing multiple stores from one folder and compacting a month's files into the archive."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from orderloom import Rules
from orderloom.jobs import archive as archiving
from orderloom.jobs.compaction import compact_month
from orderloom.jobs.stores import (
    REVIEW,
    refresh_stores,
    review_stores,
    read_store_review,
)
from orderloom.sources.downloads import classify_downloads
from orderloom.sources.month_table import MonthTable
from tests.support import (
    csv_file,
    files,
    line,
    order_id,
    to_export_records,
    make_shop,
    table,
    collect_sorted_rows,
    workbook_file,
)


def make_export_filename(store: str, hour: int) -> str:
    return f"{store}_20260501_to_20260510_20260510_{hour}0000.xlsx"


def test_refresh_processes_each_store_independently(spark, tmp_path):
    def make_workbook(*rows):
        return workbook_file(to_export_records(rows))

    contents = {
        "a.b_history.csv": csv_file(
            to_export_records(
                [line(1, "2026-04-02", 100, customer_id="x"), line(None, "soon")]
            )
        ),
        make_export_filename("a.b", 12): make_workbook(line(9, "2026-05-30")),
        make_export_filename("a.b", 15): make_workbook(
            line(2, "2026-05-01", "200.50", customer_id="x"),
            line(3, "2026-05-02", 301, customer_id="y"),
            line(4, "2026-05-03", 1),
            line(5, "2026-05-04", order_status="取消"),
        ),
        make_export_filename("aXb", 12): make_workbook(
            *(line(order, "2026-03-09", 5, customer_name="x") for order in (1, 2))
        ),
        make_export_filename("broken", 12): make_workbook(line(1, "2026-05-01")),
        make_export_filename("broken", 15): b"cut off on purpose",
        "upload.xlsx": make_workbook(
            line(1, "2026-01-01", 7), line(2, "2026-01-01", 8)
        ),
        "aXb_notes.txt": b"",
    }
    summary = refresh_stores(
        table(spark, "inbox_files", files(contents)), str(tmp_path)
    )
    assert collect_sorted_rows(summary.table("stores")) == [
        ("a.b", 3, 1, 6, 5, date(2026, 5, 4), 502, 3, 167, 1, 1),
        ("aXb", 2, 0, 2, 2, date(2026, 3, 9), 10, 2, 5, 1, 0),
        ("broken", 2, 1, 0, 0, None, 0, 0, 0, 0, 0),
        ("upload.xlsx", 1, 0, 2, 2, date(2026, 1, 1), 15, 2, 7, 2, 0),
    ]
    file_statuses = summary.table("files").collect()
    assert {row.file_name for row in file_statuses if row.superseded_by} == {
        make_export_filename("a.b", 12),
        make_export_filename("broken", 12),
    }
    assert [row.file_name for row in file_statuses if row.problem or row.misnamed] == [
        make_export_filename("broken", 15),
        "upload.xlsx",
    ]


def test_review_includes_closed_months_per_store_and_reports_exclusions(
    spark, tmp_path
):
    def make_csv_export(*orders):
        rows = [
            line(order_number, day, total, customer_id=customer_id)
            for order_number, (day, total, customer_id) in enumerate(orders)
        ]
        return csv_file(to_export_records(rows))

    contents = {
        "a_1.csv": make_csv_export(
            ("2025-12-31", 10, "x"),
            ("2026-01-01", 20, "x"),
            ("2026-01-02", 31, "y"),
            ("2026-01-03", 1, None),
        ),
        "b_1.csv": make_csv_export(
            ("2026-04-30 23:59:59", 7, "x"), ("2026-05-01", 8, "x")
        ),
        "young_1.csv": make_csv_export(("2026-05-01", 9, "x")),
        make_export_filename("broken", 12): workbook_file(
            to_export_records([line(1, "2026-02-01")])
        ),
        make_export_filename("broken", 15): b"cut off on purpose",
    }
    inbox_df = table(spark, "inbox_files", files(contents))
    output_dir = str(tmp_path)
    assert (
        review_stores(inbox_df, output_dir, date(2025, 6, 1)) is None
        and not (tmp_path / REVIEW).exists()
    )
    empty_review_df = read_store_review(spark, output_dir)
    assert collect_sorted_rows(
        review_stores(inbox_df, output_dir, date(2026, 1, 9)).table("months"),
        "store",
        "rev",
    ) == [("a", 10)]

    review_stores(inbox_df, output_dir, date(2026, 5, 10))
    assert (
        collect_sorted_rows(empty_review_df) == []
        and empty_review_df.dtypes == read_store_review(spark, output_dir).dtypes
    )
    assert collect_sorted_rows(read_store_review(spark, output_dir)) == [
        ("a", date(2026, 1, 1), 52, 3, 17, 2, 1, 1, 50.0, 1.5, 31, 20),
        ("b", date(2026, 4, 1), 7, 1, 7, 1, 1, 0, 100.0, 1.0, 7, 0),
    ]
    excluded_df = (
        spark.read.parquet(f"{output_dir}/left_out")
        .orderBy("run_at", ascending=False)
        .limit(4)
    )
    assert [
        (store, name, reason[:13])
        for store, name, reason in collect_sorted_rows(excluded_df.drop("run_at"))
    ] == [
        ("broken", None, "no usable exp"),
        ("broken", make_export_filename("broken", 12), "superseded by"),
        ("broken", make_export_filename("broken", 15), "BadZipFile: F"),
        ("young", None, "no closed mon"),
    ]


def test_classifies_downloads_using_configured_filename_pattern(spark):
    names = ["o+ 1-2 (1).xlsx", "o+ 1-2 (2).xlsx", make_export_filename("export", 12)]
    files_df = table(spark, "inbox_files", files(dict.fromkeys(names)))
    rules = Rules(download_prefix="o+", download_name=r" (\d)-(\d) \(\d\)\.xlsx")
    assert collect_sorted_rows(
        classify_downloads(files_df, rules), "range_end", "kept"
    ) == [(None, True), ("2", False), ("2", True)]


APRIL_DOWNLOAD = "export_20260401_to_20260430_x.xlsx"
APRIL_HISTORY = "history_2026-04_orders.csv"


@pytest.mark.parametrize("stored", [True, False])
def test_compacts_month_only_after_archiving_succeeds(
    spark, tmp_path, monkeypatch, stored
):
    rows = [
        line(1, "2026-04-02", 10, source_file=APRIL_DOWNLOAD),
        line(2, "2026-03-31", 20, source_file=APRIL_DOWNLOAD),
        line(3, "2026-04-03", 30, source_file=APRIL_HISTORY),
        line(4, "2026-03-04", 40, source_file="old.csv"),
        line(5, "2026-03-05", 50, source_file="upload.xlsx"),
        line(6, "2026-05-06", 60, source_file="export_20260425_to_20260506_x.xlsx"),
    ]
    archive = MonthTable.of_archive(spark, str(tmp_path / "a"))
    lines_table = MonthTable.of_lines(spark, str(tmp_path / "l"))
    march_fields = {
        "product_name": "Ring",
        "order_ts": datetime(2026, 3, 1),
        "order_month": date(2026, 3, 1),
    }
    archive.replace(
        table(
            spark,
            "archived_lines",
            [march_fields | {"order_id": order_id(order)} for order in (4, 5, 7)],
        )
    )

    def raise_storage_error(*_):
        raise PySparkException("storage is down")

    if not stored:
        monkeypatch.setattr(archiving, "_store", raise_storage_error)
    for _ in range(2):
        compact_month(make_shop(spark, rows), archive, lines_table)
    actual_rows = [
        (int(order[-1]), *rest)
        for order, *rest in collect_sorted_rows(
            lines_table.read(), "order_id", "order_total", "source_file"
        )
    ]
    unaffected_rows = [
        (4, 0, None),
        (5, 50, "upload.xlsx"),
        (6, 60, rows[-1]["source_file"]),
        (7, 0, None),
    ]
    retired_files = collect_sorted_rows(
        spark.read.parquet(lines_table.report("retired")), "source_file", "row_count"
    )
    if stored:
        assert actual_rows == [(1, 10, None), (3, 30, None), *unaffected_rows]
        assert retired_files == [(APRIL_DOWNLOAD, 2), (APRIL_HISTORY, 1)]
    else:
        assert actual_rows == [
            (1, 10, APRIL_DOWNLOAD),
            (2, 20, APRIL_DOWNLOAD),
            (3, 30, APRIL_HISTORY),
            *unaffected_rows,
        ]
        assert retired_files == []
