"""Helpers for building test inputs and comparing results. All test orders, names and contacts are synthetic."""

import csv
import io
import zipfile
from collections import Counter
from configparser import ConfigParser
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from orderloom import ExportShop
from orderloom.plans.definitions import definition
from orderloom.schema import ARCHIVE_SCHEMA, EXPORT_HEADERS, RAW_SCHEMA

LISTING_FIELDS = [("file_name", pa.string()), ("modified_at", pa.timestamp("us"))]
TABLE_SCHEMAS = {
    "export_lines": to_arrow_schema(RAW_SCHEMA),
    "export_files": pa.schema(LISTING_FIELDS),
    "inbox_files": pa.schema([*LISTING_FIELDS, ("content", pa.binary())]),
    "archived_lines": to_arrow_schema(ARCHIVE_SCHEMA),
    "plan_files": pa.schema([*LISTING_FIELDS, ("content", pa.string())]),
}
HEADER_BY_COLUMN = {name: header for header, name in EXPORT_HEADERS.items()}
DEFAULT_TIMESTAMP = datetime(2026, 5, 10, 15)

RESULT_COLUMNS = ConfigParser()
RESULT_COLUMNS.read(Path(__file__).with_name("result_columns.ini"))


def order_id(number: int) -> str:
    return f"#{20260000000000000 + number}"


def line(
    order_number: int | None, order_date, total=1000, product="Ring", **cells
) -> dict:
    """Build a raw export row."""
    formatted_id = None if order_number is None else order_id(order_number)
    row = {
        "order_id": formatted_id,
        "order_date": order_date,
        "order_total": total,
        "product_name": product,
        **cells,
    }
    return {"source_file": "a.csv"} | {
        name: None if value is None else str(value) for name, value in row.items()
    }


def with_row_ids(rows: list[dict]) -> list[dict]:
    return [{"row_id": position} | row for position, row in enumerate(rows, 1)]


def table(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, TABLE_SCHEMAS[name]),
        from_arrow_schema(TABLE_SCHEMAS[name], True),
    )


def raw_rows(spark, rows: list[dict]):
    return table(spark, "export_lines", with_row_ids(rows))


def make_shop(spark, rows: list[dict], **shop_options) -> ExportShop:
    return ExportShop(raw_rows(spark, rows), **shop_options)


def files(contents: dict) -> list[dict]:
    return [
        {"file_name": name, "modified_at": DEFAULT_TIMESTAMP, "content": content}
        for name, content in contents.items()
    ]


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write each input table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_inbox_file(inbox: Path, name: str, rows: list[dict]) -> None:
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, TABLE_SCHEMAS["export_lines"]),
        inbox / f"{name}.parquet",
    )


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the rows of `df` as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df) -> str:
    """Return the physical plan from the last execution of `df`."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_operator_row_counts(df) -> list[tuple[str, int]]:
    """Return (name, output row count) for each operator that reported one in the last execution of `df`."""

    def walk_plan(node):
        if node.metrics().contains("numOutputRows"):
            yield node.nodeName(), node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def count_scanned_rows(df) -> int:
    """Count the rows read from Parquet in the last execution of `df`, before Spark's post-scan filters."""
    return sum(
        row_count
        for name, row_count in get_operator_row_counts(df)
        if name.startswith("Scan parquet")
    )


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str | Path, name: str) -> list[dict]:
    return run_sql(data_dir, definition(name)).to_pylist()


def assert_expected_columns(result: pa.Table, name: str) -> None:
    actual = (
        f"{field.name} {field.dataType.simpleString()}"
        for field in from_arrow_schema(result.schema, True)
    )
    assert ", ".join(actual) == " ".join(RESULT_COLUMNS["columns"][name].split())


def assert_matches_definition(
    result: pa.Table, data_dir: str | Path, name: str, predicate: str = "true"
) -> None:
    def to_multiset(arrow_table: pa.Table) -> Counter:
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value
                for value in row.values()
            )
            for row in arrow_table.to_pylist()
        )

    expected = run_sql(data_dir, f"{definition(name)} WHERE {predicate}")
    assert_expected_columns(result, name)
    assert result.column_names == expected.column_names
    unexpected = to_multiset(result) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(result)
    assert (
        not unexpected and not missing
    ), f"unexpected {list(unexpected)[:3]}, missing {list(missing)[:3]}"


@contextmanager
def settings(spark, overrides: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def csv_file(records: list[list], line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode("utf-8-sig")


def to_export_records(rows: list[dict]) -> list[list]:
    """Convert raw rows to a header record followed by data records."""
    columns = [name for name in HEADER_BY_COLUMN if any(name in row for row in rows)]
    return [
        [HEADER_BY_COLUMN[name] for name in columns],
        *([row.get(name) for name in columns] for row in rows),
    ]


def make_workbook(
    sheet_rows: str, shared_strings: str = "", leave_out: str = ""
) -> bytes:
    """Build an XLSX workbook whose first worksheet is stored as sheet2.xml."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{n}" Type="{rel_ns}/{kind}" Target="{path}"/>'
            for n, (kind, path) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = '<sheets><sheet name="Orders" r:id="r1"/><sheet name="Help" r:id="r0"/></sheets>'
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rel_ns}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name in parts.keys() - {leave_out}:
            package.writestr(name, parts[name])
    return buffer.getvalue()


def text_cell(text: str | None) -> str:
    escaped = escape(text or "", {"\r": "&#13;"})
    return f'<c t="inlineStr"><is><t>{escaped}</t></is></c>' if text else "<c/>"


def workbook_file(records: list[list]) -> bytes:
    return make_workbook(
        "".join(f"<row>{''.join(map(text_cell, record))}</row>" for record in records)
    )
