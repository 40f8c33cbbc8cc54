"""Compact a closed month's export files into the archive so that the line table no longer depends on them."""

import logging
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, when, zeroifnull

from orderloom.functions.dates import month_start
from orderloom.jobs.archive import Archived, restate_months
from orderloom.operators.joins import stack
from orderloom.operators.lines import validate_rows
from orderloom.operators.pruning import OrderLookup
from orderloom.operators.ranking import first_within
from orderloom.operators.row_sets import filter_by_position
from orderloom.rules import Rules
from orderloom.schema import AMOUNT_COLUMNS, LINE_KEY, LINE_SCHEMA, ORIGIN_COLUMNS
from orderloom.shop import ExportShop
from orderloom.sources.export_files import CSV
from orderloom.sources.month_table import MonthTable
from orderloom.sources.storage import checkpoint, exists

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionResult:
    """The month's archive result and the `retired` files (source_file, row_count) that are now safe to delete."""

    archived: Archived
    retired: DataFrame


def _is_file_in_month(month: date, rules: Rules) -> Column:
    """Check whether the source file name matches a download within `month` or the history file for `month`."""
    download_pattern = rf"(?s)^{re.escape(rules.download_prefix)}_{month:%Y%m}.*_to_{month:%Y%m}.*\.xlsx\z"
    return col("source_file").rlike(download_pattern) | (
        col("source_file") == f"history_{month:%Y-%m}_orders.csv"
    )


def merge_with_archive(raw_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Merge raw rows with archived lines, deduplicating by line key.

    Archived lines take precedence over CSV history but not over other files. They have no source_file or row_id, so
    any later upsert replaces them. Only the key columns of the raw rows are shuffled.
    """
    tier = when(col("source_file").endswith(CSV), 0).otherwise(2)
    export_lines = (
        validate_rows(raw_df)
        .filter("verdict = 'ok'")
        .select(*LINE_SCHEMA.names, tier.alias("tier"))
    )
    filled_amounts = {name: zeroifnull(name) for name in AMOUNT_COLUMNS}
    renamed_df = archive_df.withColumnRenamed("order_month", "filed_under")
    archive_lines = renamed_df.withColumns(
        filled_amounts | {"tier": lit(1), "order_month": month_start()}
    )
    priority_order = [desc(name) for name in ("tier", "filed_under", *ORIGIN_COLUMNS)]

    def deduplicate_with_archive(candidates: DataFrame) -> DataFrame:
        return first_within(
            stack([candidates, archive_lines]), LINE_KEY, priority_order
        )

    from_exports = filter_by_position(
        export_lines, deduplicate_with_archive(export_lines).filter("tier <> 1")
    )
    newer_export_keys = OrderLookup(archive_lines).cover(
        export_lines.filter("tier = 2").select(*LINE_KEY, *ORIGIN_COLUMNS, "tier")
    )
    return stack(
        [from_exports, deduplicate_with_archive(newer_export_keys).filter("tier = 1")]
    ).select(*LINE_SCHEMA.names)


def compact_month(
    shop: ExportShop, archive: MonthTable, table: MonthTable, month: str | None = None
) -> CompactionResult:
    """Restate a YYYY-MM month (default: last month), retire its files, and rebuild `table` without them.

    Files are retired only after the month is successfully archived. Each is listed once in the table's `retired`
    report; none is deleted.
    """
    (archive_result,) = restate_months(shop, archive, [month] if month else [])
    is_retired = (
        _is_file_in_month(archive_result.month, shop.rules)
        if archive_result.outcome == "stored"
        else lit(False)
    )
    retired_files = checkpoint(
        shop.rows.filter(is_retired)
        .groupBy("source_file")
        .agg(count("*").alias("row_count"))
    )
    table.recover()
    table.replace(
        merge_with_archive(shop.rows.filter(~is_retired), archive.read()),
        table.months(),
    )
    report_path = table.report("retired")
    entries = retired_files.withColumn("order_month", lit(archive_result.month))
    if exists(table.spark, report_path):
        entries = entries.subtract(
            table.spark.read.schema(entries.schema).parquet(report_path)
        )
    entries.write.parquet(report_path, mode="append")
    log.info(
        "Retired %d files of %s; they are listed in %s",
        retired_files.count(),
        f"{archive_result.month:%Y-%m}",
        report_path,
    )
    return CompactionResult(archive_result, retired_files)
