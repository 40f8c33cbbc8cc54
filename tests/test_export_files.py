"""Tests for reading CSV and workbook files. Some of the files are deliberately corrupted."""

import random
from contextlib import nullcontext, suppress

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.operators.audit import inbox_audit
from orderloom.sources import decoders, export_files
from orderloom.sources.export_files import (
    LARGE_CSV_BYTES,
    ROWS_PER_BATCH,
    list_export_folder,
    read_exports,
)
from tests.support import (
    csv_file,
    files,
    line,
    to_export_records,
    table,
    text_cell,
    collect_sorted_rows,
    make_workbook,
    workbook_file,
)

CELL_STRATEGY = st.text(
    st.sampled_from(list('a ,"\\\r\n<&𠮷\N{LINE SEPARATOR}')), max_size=6
)
RECORDS_STRATEGY = st.lists(
    st.lists(CELL_STRATEGY, min_size=3, max_size=3), min_size=1, max_size=6
)


def read(spark, contents: dict[str, bytes], **options):
    return read_exports(table(spark, "inbox_files", files(contents)), **options)


@given(RECORDS_STRATEGY)
def test_csv_round_trip(records):
    assert list(decoders.csv_records(csv_file(records))) == records


@given(RECORDS_STRATEGY, st.integers(1, 20))
def test_csv_ranges_contain_each_record_exactly_once(records, range_bytes):
    content = csv_file(records)
    header = decoders.csv_header(content)
    chunks = []
    in_quotes = False
    for lines in decoders.line_ranges(content, len(header), range_bytes):
        *ends_in_quotes, record_end = decoders.scan_range(lines)
        continuation = lines[:record_end] if in_quotes else b""
        chunks[-1:] = [
            b"".join([*chunks[-1:], continuation]),
            *filter(None, [lines[len(continuation) :]]),
        ]
        in_quotes = ends_in_quotes[in_quotes]
    decoded = [list(decoders.csv_records(header + chunk)) for chunk in chunks]
    assert not in_quotes and all(chunk[0] == records[0] for chunk in decoded)
    assert [record for chunk in decoded for record in chunk[1:]] == records[1:]


@given(RECORDS_STRATEGY)
def test_workbook_round_trip(records):
    expected = [[cell or None for cell in record] for record in records if any(record)]
    assert list(decoders.workbook_records(workbook_file(records))) == expected


@given(
    st.lists(
        st.tuples(st.integers(0, 10**6), st.integers(0, 255)), min_size=1, max_size=20
    )
)
def test_corrupt_workbook_raises_only_decode_errors(mutations):
    content = bytearray(workbook_file([["訂單號碼"], ["#1"]]))
    for position, byte in mutations:
        content[position % len(content)] = byte
    with suppress(*decoders.DECODE_ERRORS):
        list(decoders.workbook_records(bytes(content)))


def test_fully_quoted_csv_is_rejected_when_truncated_inside_quotes():
    content = b'"a","b"\r\n"1","x ""y""\nz"\r\n"",","\r\n'
    for truncated in (content[:length] for length in range(len(content))):
        with pytest.raises(ValueError) if truncated.count(b'"') % 2 else nullcontext():
            list(decoders.csv_records(truncated))


def test_csv_edge_cases_are_read_as_literal_text():
    content = 'a,b\n\n5" ring,c:\\\r\n"x\r\ny",lone\rreturn\n \n""\n' + "z" * 200_000
    assert list(decoders.csv_records(content.encode())) == [
        ["a", "b"],
        ['5" ring', "c:\\"],
        ["x\r\ny", "lone\rreturn"],
        [" "],
        [""],
        ["z" * 200_000],
    ]


def test_each_file_is_parsed_with_its_own_header(spark):
    exports = read(
        spark,
        {
            "a.csv": "數量,extra,訂單號碼,數量,顧客ID\r\n2,x, #1,9,c\r\n,y".encode(
                "utf-8-sig"
            ),
            "b.csv": "訂單號碼,顧客 ID\n#2,NA".encode(),
            "c.CSV": csv_file([["訂單號碼"], ["#3"]]),
            "d.xlsx": workbook_file(
                [[None], ["顧客 ID", None, "數量"], [None], ["c", "x", "4"]]
            ),
        },
    )
    assert collect_sorted_rows(
        exports.rows, "source_file", "row_id", "order_id", "quantity", "customer_id"
    ) == [
        ("a.csv", 1, " #1", "2", None),
        ("a.csv", 2, None, None, None),
        ("b.csv", 1, "#2", None, "NA"),
        ("d.xlsx", 1, None, "4", "c"),
    ]


def test_workbook_cell_types(spark):
    shared_strings = "<si><t>訂單日期</t></si><si><r><t>Ring </t></r><r><rPr/><t>box</t></r><rPh><t>guide</t></rPh></si>"
    rows_xml = (
        f'<row><c r="A2" t="s"><v>0</v></c>{text_cell("數量")}<c r="AB2" t="str"><v>商品名稱</v></c></row>'
        '<row><c r="A3"><v>46143.999999</v></c><c r="B3"><v>2.50</v></c><c r="AB3" t="s"><v>1</v></c></row>'
        f'<row>{text_cell("46143")}</row><row><c r="A9"><v>1E+30</v></c></row>'
    )
    exports = read(spark, {"a.xlsx": make_workbook(rows_xml, shared_strings)})
    assert collect_sorted_rows(
        exports.rows, "row_id", "order_date", "quantity", "product_name"
    ) == [
        (1, "2026-05-02 00:00:00", "2.50", "Ring box"),
        (2, "46143", None, None),
        (3, "1E+30", None, None),
    ]


def test_corrupt_files_are_skipped_and_reported(spark, tmp_path, caplog):
    valid_records = [
        ["訂單號碼"],
        *([f"#{number}"] for number in range(ROWS_PER_BATCH + 1)),
    ]
    corrupt_files = {
        "empty.csv": b"",
        "cut-character.csv": csv_file(valid_records) + "字".encode()[:2],
        "open-quote.csv": csv_file(valid_records) + b'"cut',
        **{f"just-opened-{number}.csv": b'a,b\n1,2\n"' for number in range(30)},
        "long-record.csv": csv_file(valid_records) + b"a,b",
        "utf16.csv": "訂單號碼\n#1".encode("utf-16"),
        "cut.xlsx": workbook_file(valid_records)[:-40],
        "page.xlsx": b"<html>",
        "no-sheet.xlsx": make_workbook("", leave_out="xl/worksheets/sheet2.xml"),
        "bad-xml.xlsx": make_workbook(
            f"<row>{text_cell('訂單號碼')}</row><row>{text_cell('#1')}</row><row>"
        ),
        "bad-index.xlsx": make_workbook('<row><c t="s"><v>3</v></c></row>'),
    }
    exports = read(
        spark,
        corrupt_files | {"good.csv": csv_file(valid_records)},
        report=str(tmp_path),
    )
    assert collect_sorted_rows(
        exports.rows.groupBy("source_file").agg({"row_id": "max"})
    ) == [("good.csv", ROWS_PER_BATCH + 1)]
    for report_df in (exports.files, spark.read.parquet(str(tmp_path))):
        assert {row.source_file for row in report_df.collect() if row.problem} == set(
            corrupt_files
        )
    assert f"skipped 40 of 41 files; each is listed in {tmp_path}" in caplog.text


def test_large_csv_is_read_in_chunks_and_fully_rejected_if_corrupt(spark):
    row_count = 2 * ROWS_PER_BATCH + 5
    note = 'a "long",\r\n' + "x" * 450
    large_csv = csv_file(
        [
            ["訂單號碼", "訂單備註"],
            *([str(number), note] for number in range(1, row_count + 1)),
        ]
    )
    assert len(large_csv) > LARGE_CSV_BYTES
    exports = read(spark, {"large.csv": large_csv, "cut.csv": large_csv[:-5]})
    assert collect_sorted_rows(exports.rows, "row_id", "order_id", "order_note") == [
        (n, str(n), note) for n in range(1, row_count + 1)
    ]
    assert collect_sorted_rows(exports.files, "source_file", "row_count") == [
        ("cut.csv", 0),
        ("large.csv", row_count),
    ]


def test_range_reads_match_whole_file_reads_with_random_quoting(spark, monkeypatch):
    rng = random.Random(0)
    fragments = ['"', '""', ",", "\n", "\r\n", "\r", "a", "字", ',"x\n\n\n\ny"', '"\n']
    headers = [
        "訂單號碼,顧客,選項,數量\n",
        '\ufeff\r\n"訂單號碼","a\nb",顧客,選項\r\n',
        '"open',
    ]
    contents = {
        f"{number}.csv": "".join(
            [*rng.choices(headers, [9, 9, 1]), *rng.choices(fragments, k=number % 40)]
        ).encode()
        + b"\xff" * (number % 25 == 0)
        for number in range(300)
    }
    whole_file_exports = read(spark, contents)
    monkeypatch.setattr(export_files, "LARGE_CSV_BYTES", 0)
    monkeypatch.setattr(export_files, "RANGE_BYTES", 3)
    range_exports = read(spark, contents)

    def collect_file_statuses(exports):
        return collect_sorted_rows(
            exports.files.selectExpr(
                "source_file", "row_count", "known_columns", "problem IS NULL"
            )
        )

    assert collect_sorted_rows(range_exports.rows) == collect_sorted_rows(
        whole_file_exports.rows
    ) and collect_file_statuses(range_exports) == collect_file_statuses(
        whole_file_exports
    )
    assert (
        50
        < sum(is_valid for *_, is_valid in collect_file_statuses(whole_file_exports))
        < 250
    )


def test_large_file_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(export_files, "LARGE_CSV_BYTES", 1000)
    monkeypatch.setattr(export_files, "RANGE_BYTES", 100)
    df = read(
        spark,
        {
            "one.csv": csv_file(
                [["訂單號碼"], *([f"#\n{number}"] for number in range(2000))]
            )
        },
    ).rows
    assert collect_sorted_rows(df, "row_id", "order_id") == [
        (number + 1, f"#\n{number}") for number in range(2000)
    ]
    assert (
        df.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_rows_emitted_before_a_decode_error_are_discarded(spark, monkeypatch):
    monkeypatch.setattr(export_files, "ROWS_PER_BATCH", 2)
    valid_xml = "".join(
        f"<row>{text_cell(text)}</row>" for text in ("訂單號碼", "#1", "#2", "#3")
    )
    corrupt_workbook = make_workbook(f'{valid_xml}<row><c t="s"><v>3</v></c></row>')
    assert next(export_files._decode_file("late.xlsx", corrupt_workbook))[
        "order_id"
    ].to_pylist() == ["#1", "#2"]
    exports = read(
        spark, {"late.xlsx": corrupt_workbook, "sound.xlsx": make_workbook(valid_xml)}
    )
    assert collect_sorted_rows(exports.rows, "source_file") == [("sound.xlsx",)] * 3
    assert collect_sorted_rows(exports.files, "source_file", "row_count") == [
        ("late.xlsx", 0),
        ("sound.xlsx", 3),
    ]


def test_inbox_audit(spark):
    rows = [line(1, "2026-05-01"), line(2, "soon")]
    contents = {
        "old.csv": csv_file(to_export_records(rows)),
        "header.csv": csv_file([["付款狀態"]]),
        "bad.xlsx": b"",
    }
    audit = {
        row.source_file: row for row in inbox_audit(read(spark, contents)).collect()
    }
    assert audit["old.csv"][1:4] == (2, 1, False) and audit[
        "old.csv"
    ].missing_columns.startswith("order_status, pay")
    assert (
        audit["header.csv"][1:4] == (0, 0, True) and audit["header.csv"].problem is None
    )
    assert audit["bad.xlsx"].problem and audit["bad.xlsx"].missing_columns is None


@pytest.mark.parametrize("name", ["export (1).csv", "門市+補登 100%.csv"])
def test_folder_listing_preserves_file_names(spark, tmp_path, name):
    (tmp_path / name).write_bytes(csv_file([["訂單號碼"], ["#1"]]))
    assert collect_sorted_rows(
        read_exports(list_export_folder(spark, str(tmp_path))).rows, "source_file"
    ) == [(name,)]
