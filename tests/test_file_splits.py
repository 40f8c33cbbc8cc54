"""Tests for reading CSV files from storage in parallel splits. All files are synthetic; some are deliberately corrupted."""

import random
from contextlib import contextmanager

import pytest

from orderloom import Rules
from orderloom.jobs import stores
from orderloom.sources import export_files
from orderloom.sources.export_files import list_export_folder, read_exports
from orderloom.sources.file_splits import read_lines, split_ranges
from orderloom.sources.month_table import MonthTable
from orderloom.streaming import arrivals, ingest
from tests.support import (
    csv_file,
    files,
    line,
    order_id,
    to_export_records,
    table,
    collect_sorted_rows,
    workbook_file,
)


@contextmanager
def split_above(spark, threshold_bytes: int, split_bytes: int):
    """Read CSV files larger than `threshold_bytes` in splits, and make Spark reject whole-file reads above that size."""
    settings = {
        "spark.sql.sources.binaryFile.maxLength": threshold_bytes,
        "spark.sql.files.maxPartitionBytes": split_bytes,
    }
    settings["spark.sql.files.openCostInBytes"] = 0
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(export_files, "SPLIT_CSV_BYTES", threshold_bytes)
        patch.setattr(export_files, "RANGE_BYTES", split_bytes // 4)
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in settings:
                spark.conf.unset(name)


def write_files(path, contents: dict[str, bytes]) -> str:
    path.mkdir(exist_ok=True)
    for name, content in contents.items():
        (path / name).write_bytes(content)
    return str(path)


def make_orders_csv(order_numbers: range, **cells) -> bytes:
    return csv_file(
        to_export_records(
            [
                line(number, "2026-05-01", 10, order_note='a\n"b"', **cells)
                for number in order_numbers
            ]
        )
    )


def collect_file_statuses(exports):
    return collect_sorted_rows(
        exports.files.selectExpr(
            "source_file", "row_count", "known_columns", "problem IS NULL"
        )
    )


@pytest.mark.parametrize("split_bytes", [1, 7])
def test_ranges_sorted_by_part_reconstruct_the_file(spark, tmp_path, split_bytes):
    content = b"\n\n\na\r\n\xff\x00\r\n" + b"longer than a split\n\n\nb\n"
    with split_above(spark, 0, split_bytes):
        lines = read_lines(
            spark, [f"{write_files(tmp_path, {'a.csv': content})}/a.csv"]
        ).toArrow()
    _, parts, ranges = zip(*sorted(split_ranges(lines.to_batches(2), 1)))
    assert (
        b"".join(ranges) == content
        and parts[0] == 0
        and len(set(parts)) == content.count(b"\n")
    )


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    rng = random.Random(0)
    fragments = ['"', ",", "\n", "\r\n", "\r", "a", "字", "\n" * 9, "x\n" * 200]

    def make_random_record():
        return [
            "".join(rng.choices(fragments, [9] * 8 + [1], k=rng.randrange(4)))
            for _ in range(3)
        ]

    header = ["訂單號碼", "a\nb", "顧客"]
    endings = [b"", b"last", b'5" ring\n', b'"open', b"1,2,3,4\n", b"\xff\n"]
    contents = {
        f"{number}.csv": "\ufeff\r\n".encode() * (number % 4 == 0)
        + csv_file([header, *(make_random_record() for _ in range(number))])
        + endings[number % len(endings)]
        for number in range(24)
    }
    contents |= {"utf16.csv": "訂單號碼\n#1".encode("utf-16"), "blank.csv": b"\n\n"}
    whole_file_exports = read_exports(table(spark, "inbox_files", files(contents)))
    with split_above(spark, 0, 300):
        split_exports = read_exports(
            list_export_folder(spark, write_files(tmp_path, contents))
        )
    assert collect_sorted_rows(split_exports.rows) == collect_sorted_rows(
        whole_file_exports.rows
    ) and collect_file_statuses(split_exports) == collect_file_statuses(
        whole_file_exports
    )
    assert (
        sum(is_valid for *_, is_valid in collect_file_statuses(whole_file_exports))
        == 12
    )


def test_special_characters_in_file_names_without_header_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(export_files, "BROADCAST_HEADER_BYTES", 0)
    names = ["export [1].csv", "export 1.csv", "門市+補登 100%.csv", "a%20{b,c}*.csv"]
    contents = {
        name: csv_file([["x"] * n + ["訂單號碼"], ["y"] * n + [name]])
        for n, name in enumerate(names)
    }
    with split_above(spark, 0, 200):
        df = read_exports(
            list_export_folder(spark, write_files(tmp_path, contents))
        ).rows
    assert collect_sorted_rows(df, "source_file", "order_id") == [
        (name, name) for name in sorted(names)
    ]


def test_superseded_large_download_is_skipped(spark, tmp_path):
    format_name = "north_20260501_to_20260502_20260502_{}.csv".format
    contents = {
        format_name("090000"): make_orders_csv(range(90)),
        format_name("100000"): make_orders_csv(range(60)),
    }
    inbox_dir = write_files(tmp_path / "inbox", contents)
    rules = Rules(download_name=Rules().download_name.replace("xlsx", "csv"))
    with split_above(spark, 1000, 2**20):
        summary = stores.refresh_stores(
            list_export_folder(spark, inbox_dir), str(tmp_path / "reports"), rules
        )
    assert collect_sorted_rows(
        summary.table("stores"), "store", "files_dropped", "raw_rows", "rev"
    ) == [("north", 1, 60, 600)]


def test_stream_ingests_large_and_small_files_in_one_batch(spark, tmp_path):
    cancellation_workbook = workbook_file(
        to_export_records([line(7, "2026-05-01", 10, order_status="取消")])
    )
    large_csv = make_orders_csv(range(400))
    inbox_dir = write_files(
        tmp_path / "inbox", {"large.csv": large_csv, "late.xlsx": cancellation_workbook}
    )
    table_path = str(tmp_path / "lines")
    with split_above(spark, len(large_csv) - 1, 2**20):
        ingest.ingest_files(
            arrivals.read_file_stream(spark, inbox_dir),
            table_path,
            str(tmp_path / "progress"),
        ).awaitTermination()
    expected = [
        (order_id(number), "late.xlsx" if number == 7 else "large.csv")
        for number in range(400)
    ]
    assert (
        collect_sorted_rows(
            MonthTable.of_lines(spark, table_path).read(), "order_id", "source_file"
        )
        == expected
    )
