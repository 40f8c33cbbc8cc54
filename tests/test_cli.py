"""End-to-end CLI tests, from export files to published reports."""

import json
import os

import pytest

from orderloom import cli
from tests.support import (
    csv_file,
    line,
    order_id,
    to_export_records,
    collect_sorted_rows,
    workbook_file,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that replaces {} with a temporary directory containing exports, a plan and rules."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "history.csv").write_bytes(
        csv_file(to_export_records([line(1, "2026-04-02", 100)]))
    )
    for hour, order in ((12, 2), (15, 3)):
        export_path = (
            exports_dir / f"export_20260501_to_20260502_20260502_{hour}0000.xlsx"
        )
        export_path.write_bytes(
            workbook_file(
                to_export_records(
                    [line(order, "2026-05-02", 250, payment_status="settled")]
                )
            )
        )
        os.utime(export_path, (hour, hour))
    (tmp_path / "plan.json").write_text('{"_default": 1000}')
    (tmp_path / "rules.json").write_text('{"paid_statuses": ["settled"]}')
    return lambda command: cli.main(command.replace("{}", str(tmp_path)).split())


def test_load_archive_restate_and_review(run, spark, tmp_path):
    assert run("load --exports {}/exports --table {}/lines") == 0
    assert run("upsert --exports {}/exports --table {}/lines") == 0
    assert run("archive --table {}/lines --archive {}/archive") == 0
    assert (
        run("restate --table {}/lines --archive {}/archive --months 2026-03 2026-05")
        == 1
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "archive")), "order_total"
    ) == [(100,), (250,), (250,)]
    assert run("review --table {}/lines --reports {}/reports --as-of 2026-04-30") == 0
    assert (
        run("daily --table {}/nothing --archive {}/archive --reports {}/reports") == 1
    )
    assert not (tmp_path / "reports").exists()


def test_bucketed_table_supports_lookup_and_lists_superseded_partitions(
    run, spark, tmp_path
):
    for _ in range(2):
        assert run("load --exports {}/exports --table {}/lines --buckets 2") == 0
    assert (
        run(f"look-up --table {{}}/lines --orders {order_id(2)} --output {{}}/found")
        == 0
    )
    assert run("removable --table {}/lines --output {}/removable") == 0
    assert run("reconcile --exports {}/exports --output {}/differences") == 0
    matches, removable, differences = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("found", "removable", "differences")
    )
    assert [row.order_total for row in matches] == [250] and not differences
    assert [os.path.isdir(row.folder) for row in removable] == [True, True]


def test_refresh_uses_plan_and_rules_and_skips_superseded_exports(run, tmp_path):
    path_args = "--exports {}/exports --archive {}/archive --reports {}/reports"
    assert (
        run(
            f"refresh {path_args} --plan {{}}/plan.json --rules {{}}/rules.json --run-time 2026-05-02T15:00"
        )
        == 0
    )
    run_log = json.loads(
        (tmp_path / "reports" / "runs" / "2026-05-02.json").read_text()
    )
    assert [
        run_log[name]
        for name in ("files_dropped", "rev", "achievement_pct", "lines_archived")
    ] == [1, 250, 25.0, 1]


def test_query_writes_result_to_parquet(run, spark, sample_data, tmp_path):
    assert (
        run(f"query report_clock --data {sample_data}/sf0.001 --output {{}}/clock") == 0
    )
    assert spark.read.parquet(str(tmp_path / "clock")).count() == 1


def test_parse_arguments_rejects_malformed_month():
    with pytest.raises(SystemExit):
        cli.parse_arguments(
            "archive --table lines --archive archive --month 2026-5".split()
        )
