"""Queries for reading, merging and auditing exports."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import audit, lines, reconciliation, revisions
from orderloom.schema import (
    AMOUNT_COLUMNS,
    HEADER_COLUMNS,
    LINE_KEY,
    ORIGIN_COLUMNS,
    STATUS_COLUMNS,
)
from orderloom.sources.export_files import CSV, WORKBOOK, read_exports
from orderloom.sources.tables import DataFolder, load_shop

# Columns included in order line listings.
LINE_SUMMARY_COLUMNS = (
    *LINE_KEY,
    "order_ts",
    *STATUS_COLUMNS,
    *AMOUNT_COLUMNS,
    "customer_id",
    "campaign",
)


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV files in the inbox, tagging each row with its source file and row number."""
    return read_exports(
        DataFolder(spark, data_dir).inbox_files(), (CSV,)
    ).rows.withColumnRenamed("row_id", "row_no")


def read_workbook_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every workbook in the inbox, tagging each row with its source file and row number."""
    exports = read_exports(DataFolder(spark, data_dir).inbox_files(), (WORKBOOK,))
    return exports.rows.withColumnRenamed("row_id", "row_no")


def inbox_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, missing columns or read error for each export in the inbox."""
    return audit.inbox_audit(read_exports(DataFolder(spark, data_dir).inbox_files()))


def validate_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw row and report its validation result and the number of numeric values defaulted to zero."""
    return lines.validate_rows(DataFolder(spark, data_dir).export_lines()).select(
        "row_id",
        "source_file",
        "order_id",
        "order_ts",
        "member_since",
        *AMOUNT_COLUMNS,
        "zeroed_numbers",
        "verdict"
    )


def merge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line."""
    return load_shop(spark, data_dir).whole_lines


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that count as sales."""
    return load_shop(spark, data_dir).sales.select(
        *LINE_SUMMARY_COLUMNS, *ORIGIN_COLUMNS
    )


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with valid sales, including its line count."""
    orders = load_shop(spark, data_dir).order_summaries(*HEADER_COLUMNS)
    return orders.select("order_id", *HEADER_COLUMNS, "line_count")


def order_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar periods for each order."""
    return lines.with_periods(
        load_shop(spark, data_dir).orders.select("order_id", "order_ts", "order_month")
    )


def report_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report day and its period boundaries."""
    return audit.report_clock(load_shop(spark, data_dir))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between the latest sale and the latest file arrival."""
    return audit.data_freshness(
        load_shop(spark, data_dir), DataFolder(spark, data_dir).last_arrival()
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion statistics for each export file."""
    return audit.ingest_audit(
        load_shop(spark, data_dir), DataFolder(spark, data_dir).export_files()
    )


def restatement_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived orders that a restatement would change."""
    return audit.restatement_delta(
        load_shop(spark, data_dir), DataFolder(spark, data_dir).archived_lines()
    )


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of payments, refunds and late cancellations."""
    folder = DataFolder(spark, data_dir)
    return audit.order_status_changes(folder.export_lines(), folder.export_files())


def revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time monthly metrics as of each export arrival date."""
    folder = DataFolder(spark, data_dir)
    return revisions.revenue_revisions(folder.export_lines(), folder.export_files())


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged orders that no longer match their latest export."""
    folder = DataFolder(spark, data_dir)
    return reconciliation.reconcile_orders(folder.export_lines(), folder.export_files())
