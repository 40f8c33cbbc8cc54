"""Read export files into raw rows. Each file is parsed with its own header, and corrupt files are skipped entirely."""

import itertools
import logging
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    current_timestamp,
    explode,
    expr,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.functions.text import any_of
from orderloom.operators.joins import (
    broadcast_if_small,
    hint_shuffle_join,
    skew_join,
    stack,
)
from orderloom.schema import EXPORT_COLUMNS, EXPORT_HEADERS, RAW_SCHEMA
from orderloom.sources import decoders
from orderloom.sources.csv_ranges import split_at_record_boundaries
from orderloom.sources.file_splits import read_lines, split_ranges
from orderloom.sources.storage import checkpoint, file_size, new_folder, store

log = logging.getLogger(__name__)

# Pickle the readers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(decoders)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV, WORKBOOK = ".csv", ".xlsx"
TIME_COLUMNS = ("order_date", "member_since")
ROWS_PER_BATCH = 10_000

# Customer identifiers in priority order. The first one present in any of a shop's files is used.
IDENTITY_COLUMNS = ("customer_id", "customer_name", "order_id")

# Below this size per core, scanning a table of packed exports yields too few partitions to use all cores.
SMALL_SCAN_BYTES = 32 * 2**20

# A CSV file above LARGE_CSV_BYTES is first split into ranges of RANGE_BYTES, which are then decoded in parallel.
LARGE_CSV_BYTES, RANGE_BYTES = 8 * 2**20, 2**20

# In a folder, a CSV file above this size is never loaded as one value. Tasks read its splits directly from storage.
SPLIT_CSV_BYTES = 64 * 2**20

# Broadcast threshold for the combined headers of large files.
BROADCAST_HEADER_BYTES = 16 * 2**20

# Shared by four row types: raw rows, reports (one per file or part), large-file headers and large-file ranges.
_DECODED_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("row_id", pa.int64()),
        *[(name, pa.string()) for name in EXPORT_COLUMNS],
        ("row_count", pa.int64()),
        ("known_columns", pa.list_(pa.string())),
        ("problem", pa.string()),
        ("part", pa.int64()),
        ("header", pa.binary()),
        ("piece", pa.binary()),
    ]
)
_REPORT_COLUMNS = ("row_count", "known_columns", "problem")


def _build_batch(size: int, values: dict[str, list]) -> pa.RecordBatch:
    arrays = [
        (
            pa.array(values[field.name], field.type)
            if field.name in values
            else pa.nulls(size, field.type)
        )
        for field in _DECODED_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_DECODED_SCHEMA)


def _extract_column(
    records: list[decoders.Record], name: str, position: int
) -> list[str | None]:
    cells = [
        (record[position] or None) if position < len(record) else None
        for record in records
    ]
    if name in TIME_COLUMNS:
        return [
            cell.as_time() if isinstance(cell, decoders.NumericCell) else cell
            for cell in cells
        ]
    return cells


def _read_column_positions(records: Iterator[decoders.Record]) -> dict[str, int]:
    """Consume the header record and return the index of each known column."""
    header = next(records, None)
    if header is None:
        raise ValueError("the file is empty")
    return {
        name: header.index(label)
        for label, name in EXPORT_HEADERS.items()
        if label in header
    }


def _single(**values: object) -> pa.RecordBatch:
    return _build_batch(1, {name: [value] for name, value in values.items()})


def _decode(
    file_name: str, records: Iterator[decoders.Record], part: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Stream the rows of a file or `part` in batches, followed by a report row.

    A decode error can occur after rows have been emitted. The report counts those rows, and the caller must drop them.
    """
    row_count, positions, error_message = 0, {}, None
    try:
        positions = _read_column_positions(records)
        while chunk := list(itertools.islice(records, ROWS_PER_BATCH)):
            size = len(chunk)
            columns = {
                name: _extract_column(chunk, name, position)
                for name, position in positions.items()
            }
            lineage = {"source_file": [file_name] * size, "part": [part] * size}
            yield _build_batch(
                size,
                columns
                | lineage
                | {"row_id": range(row_count + 1, row_count + size + 1)},
            )
            row_count += size
    except decoders.DECODE_ERRORS as error:
        error_message = f"{type(error).__name__}: {error}"
    yield _single(
        source_file=file_name,
        part=part,
        row_count=row_count,
        known_columns=list(positions),
        problem=error_message,
    )


def _split_large_file(file_name: str, content: bytes) -> Iterator[pa.RecordBatch]:
    """Yield the CSV header, its report row, and the remaining bytes as ranges. `content` must start at offset 0."""
    header = decoders.csv_header(content)
    yield _single(source_file=file_name, header=header)
    yield from _decode(file_name, decoders.csv_records(header))
    for part, lines in enumerate(
        decoders.line_ranges(content, len(header), RANGE_BYTES)
    ):
        yield _single(source_file=file_name, part=part, piece=lines)


def _decode_file(file_name: str, content: bytes) -> Iterator[pa.RecordBatch]:
    """Decode a file with `_decode`. For a large CSV file, decode only the header and split the rest into ranges."""
    is_csv = file_name.endswith(CSV)
    if is_csv and len(content) > LARGE_CSV_BYTES:
        return _split_large_file(file_name, content)
    return _decode(
        file_name,
        decoders.csv_records(content) if is_csv else decoders.workbook_records(content),
    )


def _decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like `_decode_file`, but for CSV input splits. A header extending past the first range is treated as corrupt."""
    for file_name, part, lines in split_ranges(batches, RANGE_BYTES):
        if part == 0:
            yield from _split_large_file(file_name, lines)
        else:
            yield _single(source_file=file_name, part=part, piece=lines)


def _decode_piece(
    file_name: str, part: int, header: bytes, piece: bytes
) -> Iterator[pa.RecordBatch]:
    return _decode(file_name, decoders.csv_records(header + piece), part)


def _decode_each(
    df: DataFrame, decode: Callable[..., Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Apply `decode` to each row, passing the column values as positional arguments."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                yield from decode(*(value.as_py() for value in values))

    return df.mapInArrow(decode_partition, from_arrow_schema(_DECODED_SCHEMA))


def _decode_files(exports: DataFrame) -> DataFrame:
    """Run the first decoding pass over all files, whether given as inline content or by location."""
    spark, locations = exports.sparkSession, []
    if "location" in exports.columns:
        # Spark needs the paths to plan a scan. Collecting is safe because the driver already holds the full listing.
        locations = [
            row.location
            for row in exports.where("location IS NOT NULL")
            .select("location")
            .collect()
        ]
        exports = exports.where("location IS NULL")
    decoded_df = _decode_each(
        _repartition_if_small(exports.select("file_name", "content")), _decode_file
    )
    if locations:
        return decoded_df.union(
            read_lines(spark, locations).mapInArrow(_decode_splits, decoded_df.schema)
        )
    return decoded_df


def _materialise(df: DataFrame, folder: str | None) -> DataFrame:
    return store(df, folder) if folder else checkpoint(df)


def _split_rows_and_reports(decoded_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    reports = decoded_df.where("row_count IS NOT NULL")
    return decoded_df.where("row_id IS NOT NULL"), reports.select(
        "source_file", "part", *_REPORT_COLUMNS
    )


def _attach_headers(chunks: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each chunk to its file's header."""
    (header_bytes,) = headers.selectExpr(
        "sum(length(header) + octet_length(source_file))"
    ).first()
    headers = (
        broadcast(headers)
        if header_bytes <= BROADCAST_HEADER_BYTES
        else hint_shuffle_join(headers)
    )
    return skew_join(chunks, headers, "source_file").select(
        "source_file", "part", "header", "piece"
    )


def _decode_large_files(
    decoded_df: DataFrame, folder: str | None
) -> tuple[DataFrame, DataFrame]:
    """Decode the ranges remaining in `decoded_df`, and return all rows plus one report per file.

    Row ids start at 1 in each chunk and are then offset by the row count of the file's preceding chunks.
    """
    rows, reports = _split_rows_and_reports(decoded_df)
    ranges = decoded_df.where("part IS NOT NULL").select("source_file", "part", "piece")
    if not (num_ranges := ranges.count()):
        return rows, reports
    chunks, unclosed_quotes = split_at_record_boundaries(ranges, num_ranges)
    chunks = _attach_headers(
        chunks, decoded_df.where("header IS NOT NULL").select("source_file", "header")
    )
    chunk_rows, chunk_reports = _split_rows_and_reports(
        _materialise(_decode_each(chunks, _decode_piece), folder)
    )
    running_total = F.sum("row_count").over(
        Window.partitionBy("source_file").orderBy("part")
    )
    offsets = chunk_reports.select(
        "source_file", "part", (running_total - col("row_count")).alias("shift")
    )
    rows_with_offsets = chunk_rows.join(
        broadcast_if_small(offsets, num_ranges), ["source_file", "part"]
    )
    unclosed_quotes = unclosed_quotes.withColumn(
        "problem", lit(f"ValueError: {decoders.UNCLOSED_QUOTE_MESSAGE}")
    )
    reports = (
        stack([reports, chunk_reports, unclosed_quotes])
        .groupBy("source_file")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[F.min(name).alias(name) for name in ("known_columns", "problem")],
        )
    )
    return (
        stack([rows, rows_with_offsets.withColumn("row_id", expr("row_id + shift"))]),
        reports,
    )


def _repartition_if_small(exports: DataFrame) -> DataFrame:
    """Repartition a small exports table across all cores. Larger tables are split by the scan, avoiding a shuffle."""
    spark = exports.sparkSession
    paths = exports.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(paths) < cores
        and sum(file_size(spark, unquote(path)) for path in paths)
        < cores * SMALL_SCAN_BYTES
    ):
        return exports.repartition(cores)
    return exports


def _write_report(reports: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Append one row per file to the table at `path` and log the totals.

    Return the per-file report and the number of files that failed after emitting rows.
    """
    files = reports.selectExpr(
        "source_file",
        "if(problem IS NULL, row_count, 0) AS row_count",
        "if(problem IS NULL, known_columns, array()) AS known_columns",
        "problem",
    )
    files.withColumn("read_at", current_timestamp()).hint("rebalance").write.parquet(
        path, mode="append"
    )
    num_files, num_rows, num_skipped, num_partial = reports.selectExpr(
        "count(*)",
        "zeroifnull(sum(row_count) FILTER (WHERE problem IS NULL))",
        "count(problem)",
        "count(problem) FILTER (WHERE row_count > 0)",
    ).first()
    level = logging.WARNING if num_skipped else logging.INFO
    log.log(
        level,
        "Read %d rows and skipped %d of %d files; each is listed in %s",
        num_rows,
        num_skipped,
        num_files,
        path,
    )
    return files, num_partial


@dataclass(frozen=True)
class Exports:
    """The result of reading exports: raw `rows` and a per-file report (row_count, known_columns, problem)."""

    rows: DataFrame
    files: DataFrame

    @cached_property
    def columns(self) -> set[str]:
        """The export columns present in at least one readable file."""
        return set(
            self.files.select(explode("known_columns").alias("name"))
            .agg(collect_set("name"))
            .first()[0]
        )

    def identified_rows(self) -> DataFrame:
        """Return `rows`, falling back to customer_name and then order_id if no file has a customer_id column."""
        id_column = next(
            (name for name in IDENTITY_COLUMNS if name in self.columns),
            IDENTITY_COLUMNS[-1],
        )
        return self.rows.withColumn("customer_id", col(id_column))


def list_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's files in the `as_export_files` schema. File content is read only when needed."""
    return as_export_files(spark.read.format("binaryFile").load(folder))


def as_export_files(binary_files: DataFrame) -> DataFrame:
    """Convert rows from Spark's binaryFile source to (file_name, modified_at, content, location).

    Very large CSV files get a location instead of content. They are selected by file metadata, so the source never
    opens them. The source returns no row for zero-byte files.
    """
    needs_split = (col("_metadata.file_size") > SPLIT_CSV_BYTES) & col(
        "_metadata.file_name"
    ).endswith(CSV)
    metadata = (
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS modified_at",
    )
    inline_df = binary_files.where(~needs_split).selectExpr(*metadata, "content")
    return stack(
        [
            inline_df,
            binary_files.where(needs_split).selectExpr(*metadata, "path AS location"),
        ]
    )


def read_exports(
    files: DataFrame,
    suffixes: tuple[str, ...] = (CSV, WORKBOOK),
    folder: str | None = None,
    report: str | None = None,
) -> Exports:
    """Read the `files` (file_name, content, optional location) that match `suffixes`, skipping unreadable ones.

    Files are decoded once, in parallel, into a new table in the scratch `folder`, or a checkpoint if none is given.
    Each task holds one batch of rows at a time, so rows already emitted from a corrupt file are removed afterwards
    with an anti join. Each file's row count or error is appended to the `report` table, which defaults to a new table
    in the shared folder.
    """
    is_export = any_of(files.file_name.endswith(suffix) for suffix in suffixes)
    rows, reports = _decode_large_files(
        _materialise(_decode_files(files.where(is_export)), folder), folder
    )
    file_reports, num_partial = _write_report(
        reports, report or new_folder(files.sparkSession, "file-report")
    )
    if num_partial:
        corrupt_files = reports.where("problem IS NOT NULL AND row_count > 0").select(
            "source_file"
        )
        rows = skew_join(
            rows,
            broadcast_if_small(corrupt_files, num_partial),
            "source_file",
            "left_anti",
        )
    return Exports(rows.selectExpr(*RAW_SCHEMA.names), file_reports)
