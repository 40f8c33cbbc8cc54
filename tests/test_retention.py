"""Tests for retention of replaced month partitions: which are deleted, listed as removable, or left untouched."""

from datetime import date, datetime
from pathlib import Path

import pytest

from orderloom.jobs.backfill import backfill
from orderloom.sources import storage
from orderloom.sources.month_table import MonthTable
from orderloom.sources.retention import (
    RewriteRun,
    month_versions,
    removable_months,
    report_removable,
)
from orderloom.streaming import arrivals, ingest
from tests.support import (
    write_inbox_file,
    line,
    raw_rows,
    make_shop,
    table,
    collect_sorted_rows,
)

APRIL, MAY = date(2026, 4, 1), date(2026, 5, 1)


@pytest.fixture
def lines(spark, tmp_path):
    return MonthTable.of_lines(spark, str(tmp_path / "lines"))


def write(month_table: MonthTable, run: RewriteRun, order_total: int) -> None:
    """Overwrite the May partition with a single order whose total is `order_total`."""
    df = make_shop(
        month_table.spark,
        [line(1, "2026-05-01", order_total) | {"row_id": order_total}],
    ).lines
    run.rewrite(month_table, df, [MAY], str(order_total))


def list_swap_folders(month_table: MonthTable) -> set[str]:
    return {
        str(file.parent.relative_to(month_table.path))
        for file in Path(month_table.path, "_swaps").rglob("*.parquet")
    }


def list_removable_folders(month_table: MonthTable) -> set[str]:
    return {
        folder
        for (folder,) in collect_sorted_rows(removable_months(month_table), "folder")
    }


def test_ingest_removes_replaced_versions_except_those_from_earlier_runs(
    spark, lines, tmp_path
):
    lines.replace(
        make_shop(spark, [line(1, "2026-05-01"), line(2, "2026-04-01")]).lines
    )
    for order_number in range(10, 20):
        write_inbox_file(
            tmp_path / "inbox",
            str(order_number),
            [line(order_number, "2026-05-02") | {"row_id": order_number}],
        )
    stream = arrivals.read_row_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)
    ingest.ingest_rows(
        stream, lines.path, str(tmp_path / "progress")
    ).awaitTermination()

    ((folder, month, size, error),) = collect_sorted_rows(removable_months(lines))
    assert (
        list_swap_folders(lines) == {folder}
        and len(list(Path(lines.path, "_swaps").iterdir())) == 1
    )
    assert (month, error, spark.read.parquet(f"{lines.path}/{folder}").count()) == (
        MAY,
        None,
        1,
    ) and size > 0
    states = collect_sorted_rows(month_versions(lines), "line_count", "state")
    assert states == [
        *((count, "removed") for count in range(2, 11)),
        (11, "current"),
    ] and lines.size() == (12, 12)


def test_retains_partitions_written_or_modified_by_another_writer(spark, lines):
    run = RewriteRun()
    write(lines, run, 1)
    lines.replace(make_shop(spark, [line(1, "2026-05-01", 2)]).lines)
    write(lines, run, 3)
    Path(lines.path, f"order_month={MAY}", "_audit.txt").write_text("keep this")
    write(lines, run, 4)
    assert (run.removed, run.kept) == (0, 2) and list_removable_folders(
        lines
    ) == list_swap_folders(lines)
    assert len(list(Path(lines.path).rglob("_audit.txt"))) == 1


def test_failed_removal_is_reported_without_failing_run(lines, monkeypatch, caplog):
    def raise_read_only_error(*_):
        raise OSError("storage is read-only")

    run = RewriteRun()
    write(lines, run, 1)
    with monkeypatch.context() as patch:
        patch.setattr(storage, "remove_own_folder", raise_read_only_error)
        write(lines, run, 2)
    write(lines, run, 3)
    assert collect_sorted_rows(
        month_versions(lines), "written_by", "replaced_by", "state"
    ) == [("1", "2", "listed"), ("2", "3", "removed"), ("3", None, "current")]
    assert (
        collect_sorted_rows(removable_months(lines), "problem")
        == [("storage is read-only",)]
        and "read-only" in caplog.text
    )
    assert (run.removed, run.kept) == (1, 1) and collect_sorted_rows(
        lines.read(), "order_total"
    ) == [(3,)]


@pytest.mark.parametrize(
    ("renames", "total"), [(0, 1), (2, 2)], ids=["only staged", "half swapped"]
)
def test_folders_orphaned_by_interrupted_run_are_listed_as_removable(
    lines, monkeypatch, renames, total
):
    run = RewriteRun()
    original_rename = storage.rename
    completed_renames = []

    def rename_or_interrupt(*paths):
        if len(completed_renames) == renames:
            raise InterruptedError
        completed_renames.append(original_rename(*paths))

    write(lines, run, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "rename", rename_or_interrupt)
        write(lines, run, 2)
    report_removable(lines)
    assert collect_sorted_rows(lines.read(), "order_total") == [(total,)]
    assert (
        list_removable_folders(lines) == list_swap_folders(lines)
        and len(list_swap_folders(lines)) == 1
    )


def test_backfill_retains_year_end_versions_and_is_idempotent(spark, lines):
    modified_times = {
        "a.csv": datetime(2025, 2, 1),
        "b.csv": datetime(2025, 12, 31),
        "c.csv": datetime(2026, 1, 1),
    }
    files_df = table(
        spark,
        "export_files",
        [
            {"file_name": name, "modified_at": mtime}
            for name, mtime in modified_times.items()
        ],
    )
    order_dates = {
        "a.csv": "2026-04-01",
        "b.csv": "2026-05-01",
        "c.csv": "2026-04-02",
        "unlisted.csv": "2026-01-01",
    }
    raw_df = raw_rows(
        spark, [line(1, day, source_file=name) for name, day in order_dates.items()]
    )
    runs = backfill(raw_df, files_df, lines)
    assert {year: (run.removed, run.kept) for year, run in runs.items()} == {
        2025: (1, 0),
        2026: (0, 1),
    }

    assert [
        (run.removed, run.kept) for run in backfill(raw_df, files_df, lines).values()
    ] == [(0, 0), (0, 0)]
    assert collect_sorted_rows(month_versions(lines)) == [
        (APRIL, "2025-01-01", 1, "2025-10-01", "removed"),
        (APRIL, "2026-01-01", 1, None, "current"),
        (MAY, "2025-10-01", 1, "2026-01-01", "listed"),
    ]
