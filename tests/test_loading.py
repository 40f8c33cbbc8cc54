"""Tests for loading, upserting and archiving, including which partitions are rewritten and failure recovery."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from orderloom.jobs import archive, load
from orderloom.jobs.upsert import upsert_exports, upsert_lines, with_upsert_outcomes
from orderloom.plans import exports, runs
from orderloom.schema import ARCHIVE_SCHEMA
from orderloom.sources import storage
from orderloom.sources.month_table import MonthTable
from orderloom.sources.storage import new_folder
from tests.support import (
    DEFAULT_TIMESTAMP,
    csv_file,
    run_sql_definition,
    files,
    line,
    order_id,
    raw_rows,
    to_export_records,
    make_shop,
    table,
    collect_sorted_rows,
    workbook_file,
    write_data_folder,
)

FEBRUARY, MARCH, APRIL, MAY = (date(2026, month, 1) for month in (2, 3, 4, 5))


def inbox(spark, **rows_by_file):
    """Build an inbox DataFrame with one file per keyword argument, e.g. `a_csv=rows` becomes `a.csv`."""
    contents = {
        name.replace("_", "."): (csv_file if name.endswith("csv") else workbook_file)(
            to_export_records(rows)
        )
        for name, rows in rows_by_file.items()
    }
    return table(spark, "inbox_files", files(contents))


def list_data_files(month_table: MonthTable, month: date) -> set[Path]:
    return set(Path(month_table.path, f"order_month={month}").glob("*.parquet"))


def content(month_table: MonthTable) -> list[tuple]:
    rows = collect_sorted_rows(
        month_table.read(), "order_id", "order_month", "order_total"
    )
    return [(int(order[-3:]), month, total) for order, month, total in rows]


def upsert(month_table: MonthTable, **rows_by_file) -> list[str]:
    changes = upsert_exports(
        inbox(month_table.spark, **rows_by_file),
        month_table,
        new_folder(month_table.spark, "upsert"),
    )
    return [
        outcome
        for _, outcome in collect_sorted_rows(
            with_upsert_outcomes(month_table.read(), changes), "order_id", "outcome"
        )
    ]


@pytest.fixture
def lines(spark, tmp_path):
    month_table = MonthTable.of_lines(spark, str(tmp_path / "lines"))
    rows = [
        line(1, "2026-02-05"),
        line(2, "2026-03-05", product=None),
        line(3, "2026-04-05"),
        line(4, "2026-04-06"),
    ]
    month_table.replace(
        make_shop(spark, [row | {"source_file": "m.xlsx"} for row in rows]).lines
    )
    return month_table


def test_load_overwrites_the_table_and_is_idempotent(spark, lines):
    inbox_df = inbox(
        spark,
        a_xlsx=[line(1, "2026-05-01", 1)],
        z_csv=[line(1, "2026-04-01", 2), line(9, "2026-04-01", 3)],
    )
    for _ in range(2):
        result = load.load_exports(inbox_df, lines)
        assert content(lines) == [(1, MAY, 1), (9, APRIL, 3)]
    assert (result.lines, result.orders) == (2, 2)
    assert collect_sorted_rows(result.files, "source_file", "row_count") == [
        ("a.xlsx", 1),
        ("z.csv", 2),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(lines.report("files")), "row_count"
    ) == [(1,), (1,), (2,), (2,)]


def test_load_without_usable_exports_fails_and_preserves_the_table(spark, lines):
    unusable_files = files({"a.xlsx": b"", "b.csv": b"x,y\n1,2", "c.txt": b""})
    with pytest.raises(load.NoUsableDataError):
        load.load_exports(table(spark, "inbox_files", unusable_files), lines)
    assert len(content(lines)) == 4


@pytest.mark.parametrize(
    ("cells", "identity"),
    [
        ({"customer_id": None, "customer_name": "Al"}, None),
        ({"customer_name": "Al"}, "Al"),
        ({}, order_id(1)),
    ],
)
def test_customer_id_fallback_when_column_is_missing(spark, tmp_path, cells, identity):
    month_table = MonthTable.of_lines(spark, str(tmp_path))
    load.load_exports(inbox(spark, a_csv=[line(1, "2026-05-01", **cells)]), month_table)
    assert collect_sorted_rows(month_table.read(), "customer_id") == [(identity,)]


def test_upsert_rewrites_only_changed_partitions(lines):
    incoming_files = {
        "z_csv": [line(1, "2026-02-05", 7)],
        "n_xlsx": [line(2, "2026-04-01", 8, product=None), line(5, "2026-05-01", 9)],
    }
    february_files = list_data_files(lines, FEBRUARY)
    assert upsert(lines, **incoming_files) == [
        "kept",
        "replaced",
        "kept",
        "kept",
        "inserted",
    ]
    expected = [
        (1, FEBRUARY, 1000),
        (2, APRIL, 8),
        (3, APRIL, 1000),
        (4, APRIL, 1000),
        (5, MAY, 9),
    ]
    assert (
        content(lines) == expected
        and list_data_files(lines, FEBRUARY) == february_files
    )

    april_files = list_data_files(lines, APRIL)
    upsert(lines, **incoming_files)
    assert content(lines) == expected and list_data_files(lines, APRIL) == april_files


def test_redelivered_file_replaces_its_lines_regardless_of_row_position(lines):
    assert upsert(lines, m_xlsx=[line(4, "2026-04-06", 5)])[3] == "replaced"
    assert content(lines)[3] == (4, APRIL, 5)


@pytest.mark.parametrize(("renames", "visible"), [(0, 4), (2, 2), (3, 3), (5, 4)])
def test_next_upsert_recovers_from_interrupted_partition_swap(
    lines, monkeypatch, renames, visible
):
    original_rename = storage.rename
    completed_renames = []

    def rename_or_interrupt(*paths):
        if len(completed_renames) == renames:
            raise InterruptedError
        completed_renames.append(original_rename(*paths))

    incoming_files = {"n_xlsx": [line(3, "2026-05-01", 9), line(1, "2026-05-01", 8)]}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "rename", rename_or_interrupt)
        upsert(lines, **incoming_files)
    assert len(content(lines)) == visible
    upsert(lines, **incoming_files)
    assert content(lines) == [
        (1, MAY, 8),
        (2, MARCH, 1000),
        (3, MAY, 9),
        (4, APRIL, 1000),
    ]


def test_out_of_order_upserts_match_a_single_merge(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        line(rng.randrange(12), f"2026-0{rng.randint(2, 5)}-01", position)
        | {"source_file": rng.choice(["z.csv", "a.xlsx"]), "row_id": position}
        for position in range(40)
    ]
    rng.shuffle(rows)
    month_table = MonthTable.of_lines(spark, str(tmp_path))
    for batch in (rows[:15], rows[15:30], rows[:15], rows[30:]):
        upsert_lines(
            month_table, make_shop(spark, batch).lines, new_folder(spark, "upsert")
        )
    assert collect_sorted_rows(month_table.read()) == collect_sorted_rows(
        make_shop(spark, rows).lines
    )


def test_sample_inbox_load_and_upsert_match_reference_merge(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.001")
    raw_df = exports.read_csv_exports(spark, data_dir).union(
        exports.read_workbook_exports(spark, data_dir)
    )
    inbox_rows = raw_df.withColumnRenamed("row_no", "row_id").toArrow().to_pylist()
    inbox_dir = write_data_folder(tmp_path, export_lines=inbox_rows)

    def index_by_key(rows):
        return {
            (row["order_id"], row["product_name"], row["variant"]): row for row in rows
        }

    def assert_rows_match(result_df, expected):
        assert result_df.count() == len(expected)
        for key, row in index_by_key(result_df.toArrow().to_pylist()).items():
            assert row.items() <= expected[key].items()

    def get_precedence(row):
        return not row["source_file"].endswith(".csv"), row["source_file"]

    incoming = index_by_key(run_sql_definition(inbox_dir, "merge_exports"))
    assert_rows_match(runs.load_export_folder(spark, data_dir), incoming)
    merged = index_by_key(
        row | {"outcome": "kept"}
        for row in run_sql_definition(data_dir, "merge_exports")
    )
    for key, row in incoming.items():
        if key not in merged or get_precedence(row) >= get_precedence(merged[key]):
            merged[key] = row | {"outcome": "replaced" if key in merged else "inserted"}
    assert_rows_match(runs.upsert_new_exports(spark, data_dir), merged)


def test_pruning_drops_only_rows_from_superseded_downloads(spark, tmp_path):
    older, newer = (
        f"export_20260501_to_20260502_2026050{day}_120000.xlsx" for day in (2, 3)
    )
    listing_df = table(
        spark,
        "export_files",
        [
            {"file_name": name, "modified_at": DEFAULT_TIMESTAMP}
            for name in (older, newer)
        ],
    )
    raw_df = raw_rows(
        spark,
        [line(1, None, source_file=name) for name in (older, newer, "unlisted.csv")],
    )
    load.prune_exports(raw_df, listing_df, str(tmp_path / "pruned"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "pruned")), "source_file"
    ) == [(newer,), ("unlisted.csv",)]


@pytest.fixture
def old_archive(spark, tmp_path):
    month_table = MonthTable.of_archive(spark, str(tmp_path / "archive"))
    month_table.replace(
        make_shop(spark, [line(1, "2026-02-05", 1), line(2, "2026-03-05", 1)]).lines
    )
    return month_table


@pytest.fixture
def shop(spark):
    rows = [
        line(3, "2026-03-31 23:59:59", 2),
        line(4, "2026-04-01", 2, order_status="取消"),
        line(5, "2026-04-30"),
    ]
    return make_shop(spark, [*rows, line(5, "2026-05-01")])


def test_month_is_archived_once_unless_forced(spark, shop, old_archive):
    assert archive.archive_month(shop, old_archive) == archive.Archived(
        APRIL, "stored", lines=1, orders=1
    )
    assert archive.archive_month(shop, old_archive, "2026-03").outcome == "skipped"
    assert archive.archive_month(shop, old_archive, "2026-01").outcome == "empty"
    assert content(old_archive) == [(1, FEBRUARY, 1), (2, MARCH, 1), (4, APRIL, 2)]
    assert (
        archive.archive_month(shop, old_archive, "2026-03", force=True).outcome
        == "stored"
    )
    assert content(old_archive) == [(1, FEBRUARY, 1), (3, MARCH, 2), (4, APRIL, 2)]
    assert old_archive.months() == [FEBRUARY, MARCH, APRIL]
    assert spark.read.parquet(old_archive.path).schema == ARCHIVE_SCHEMA


def test_restatement_continues_after_a_month_fails(shop, old_archive, monkeypatch):
    original_replace = MonthTable.replace
    february_files = list_data_files(old_archive, FEBRUARY)

    def fail_on_march_write(self, df):
        if not df.filter(df.order_month == MARCH).isEmpty():
            raise PySparkException("storage is down")
        return original_replace(self, df)

    months = ["2026-04", "2026-02", "2026-03"]
    with monkeypatch.context() as patch:
        patch.setattr(MonthTable, "replace", fail_on_march_write)
        results = archive.restate_months(shop, old_archive, months)
        assert [result.outcome for result in results] == ["empty", "failed", "stored"]
    archive.restate_months(shop, old_archive, months)
    assert content(old_archive) == [(1, FEBRUARY, 1), (3, MARCH, 2), (4, APRIL, 2)]
    assert list_data_files(old_archive, FEBRUARY) == february_files


def test_restatement_rejects_malformed_month_before_writing(shop, old_archive):
    with pytest.raises(ValueError, match="YYYY-MM"):
        archive.restate_months(shop, old_archive, ["2026-04", "April"])
    assert old_archive.months() == [FEBRUARY, MARCH]
