"""Parse records from a single CSV file or Excel workbook.

Spark's CSV reader maps columns in all files by position from a single header and cannot reject a corrupt file as a
whole, and Spark has no Excel reader. These helpers run inside the tasks that read the files to cover those cases.
"""

import codecs
import csv
import io
import itertools
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce
from xml.etree import ElementTree

Record = list[str | None]

# Exceptions raised for corrupt files. Encrypted archives raise RuntimeError; corrupt compressed streams raise OSError.
DECODE_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    RuntimeError,
    csv.Error,
    lzma.LZMAError,
    zlib.error,
    zipfile.BadZipFile,
    ElementTree.ParseError,
)

UNCLOSED_QUOTE_MESSAGE = "a quote is left open"

# Epoch for Excel serial dates.
SERIAL_EPOCH = datetime(1899, 12, 30)

# Valid UTF-8 never decodes to lone surrogates, so they are safe to use as sentinels.
_LONE_RETURN, _END_OF_FILE = "\ud800", "\ud801"

# An opening quote only counts at the start of a field. The group captures the closing quote, or is empty if missing.
_QUOTED_CELL = re.compile(rb'"(?<![^,\n]")[^"]*(?:""[^"]*)*("?)')
_QUOTED_CELL_OR_LINE_END = re.compile(_QUOTED_CELL.pattern + rb"|\n")
_BEFORE_HEADER = re.compile(b"(?:%s)?(?:\r?\n)*" % codecs.BOM_UTF8)


class NumericCell(str):
    """The raw text of a numeric cell. In a date column, it is an Excel serial date."""

    def as_time(self) -> str:
        """Format the serial date as a timestamp to the nearest second, or return the raw text if it is invalid."""
        try:
            return (
                SERIAL_EPOCH + timedelta(seconds=round(Decimal(self) * 86400))
            ).isoformat(" ")
        except (ArithmeticError, ValueError):
            return str(self)


def csv_records(content: bytes) -> Iterator[Record]:
    """Yield UTF-8 CSV records, header first. Raises on an unclosed quote or a record with too many fields."""
    stream = io.BytesIO(content)
    stream.seek(len(codecs.BOM_UTF8) if content.startswith(codecs.BOM_UTF8) else 0)
    lines = map(bytes.decode, stream)
    # Only LF and CRLF terminate a record, but the csv module also treats a lone CR as a terminator.
    has_lone_cr = content.count(b"\r") > content.count(b"\r\n")
    if has_lone_cr:
        lines = (re.sub("\r(?!\n)", _LONE_RETURN, line) for line in lines)
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    num_columns = None
    # Append a two-field sentinel record. An unclosed quote would cause it to be parsed as part of a single field.
    for record in filter(
        None, csv.reader(itertools.chain(lines, [f"{_END_OF_FILE},{_END_OF_FILE}"]))
    ):
        if record == [_END_OF_FILE, _END_OF_FILE]:
            return
        num_columns = num_columns or len(record)
        if len(record) > num_columns:
            raise ValueError("a record is longer than the header")
        if record[-1].endswith(_END_OF_FILE):
            raise ValueError(UNCLOSED_QUOTE_MESSAGE)
        yield (
            [field.replace(_LONE_RETURN, "\r") for field in record]
            if has_lone_cr
            else record
        )


def _first_record_end(content: bytes | memoryview) -> int | None:
    return next(
        (
            match.end()
            for match in _QUOTED_CELL_OR_LINE_END.finditer(content)
            if match[1] is None
        ),
        None,
    )


def csv_header(content: bytes) -> bytes:
    """Return the bytes of a CSV file up to the end of its first record."""
    start = _BEFORE_HEADER.match(content).end()
    return content[
        : start + (_first_record_end(memoryview(content)[start:]) or len(content))
    ]


def line_ranges(content: bytes, start: int, size: int) -> Iterator[bytes]:
    """Split `content` from `start` into ranges of `size` bytes, each extended to a line feed, without parsing it."""
    while start < len(content):
        end = content.find(b"\n", start + size - 1) + 1 or len(content)
        yield content[start:end]
        start = end


def scan_range(lines: bytes) -> tuple[bool, bool, int | None]:
    """Return whether CSV `lines` end inside a quoted field when starting outside one, and when starting inside one.

    The third value applies to the second case: the end offset of the continued record, or None if it does not end here.
    """
    quote_prefixed = b'"' + lines
    end = _first_record_end(quote_prefixed)
    return (
        *(_QUOTED_CELL.findall(text)[-1:] == [b""] for text in (lines, quote_prefixed)),
        end and end - 1,
    )


def workbook_records(content: bytes) -> Iterator[Record]:
    """Yield the non-empty rows from the first sheet of an .xlsx file, header first."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_path = _related_parts(package, "")["officeDocument"]
        parts = _related_parts(package, workbook_path)
        first_sheet = ElementTree.fromstring(package.read(workbook_path)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        sheet_path = parts[
            {_local_name(name): value for name, value in first_sheet.items()}["id"]
        ]
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(package, parts["sharedStrings"], "si")
            ]
        for row in _iter_elements(package, sheet_path, "row"):
            record = _row_values(row, shared_strings)
            if any(record):
                yield record


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _related_parts(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths that `part` references, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return paths


def _iter_elements(
    package: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream the XML elements with local name `name`, clearing each after use to free memory."""
    suffix = "}" + name
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic guides."""
    text = ""
    for node in item:
        if node.tag.endswith("}t"):
            text += node.text or ""
        elif node.tag.endswith("}r"):
            text += _extract_text(node)
    return text


def _row_values(row: ElementTree.Element, shared_strings: list[str]) -> Record:
    record: Record = []
    for cell in row:
        column_letters = cell.get("r", "").rstrip("0123456789")
        column = (
            reduce(
                lambda acc, letter: acc * 26 + ord(letter) - 64, column_letters[:3], 0
            )
            or len(record) + 1
        )
        record.extend([None] * (column - len(record)))
        cell_type = cell.get("t", "n")
        for node in cell:
            if node.tag.endswith("}is"):
                record[column - 1] = _extract_text(node)
            elif node.tag.endswith("}v") and node.text:
                value = node.text
                record[column - 1] = (
                    shared_strings[int(value)]
                    if cell_type == "s"
                    else NumericCell(value) if cell_type == "n" else value
                )
    return record
