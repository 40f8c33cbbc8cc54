"""Ingestion jobs: load order exports into the line table and sales plans into the plan tables."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, inline, zeroifnull

from orderloom.operators.lines import merge_exports
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.schema import RAW_SCHEMA
from orderloom.session import run_concurrently
from orderloom.sources.downloads import (
    count_superseded,
    classify_downloads,
    drop_superseded,
)
from orderloom.sources.export_files import read_exports
from orderloom.sources.month_table import MonthTable
from orderloom.sources.plan_files import parse_plans
from orderloom.sources.storage import checkpoint, scratch_folder

log = logging.getLogger(__name__)

# Maps each plan table to its entry kind and the columns that follow file_name.
PLAN_TABLES = {
    "defaults": ("default", ["amount"]),
    "targets": ("target", ["plan_month", "amount"]),
    "holders": (
        "holder",
        ["holder_id", "holder_name", "match_type", "match_value", "note"],
    ),
    "quotas": ("quota", ["plan_month", "holder_id", "amount"]),
}


class NoUsableDataError(Exception):
    """Raised when a job has no usable input and an empty result would mask the problem."""


@dataclass(frozen=True)
class Loaded:
    """Result of a load: the table's line and order counts, and each file's row count or skip reason."""

    lines: int
    orders: int
    files: DataFrame


def load_exports(files_df: DataFrame, table: MonthTable) -> Loaded:
    """Overwrite `table` with the merged lines of the export files and append every file to its file report."""
    with scratch_folder(table.spark) as scratch_dir:
        exports = read_exports(
            files_df, folder=scratch_dir, report=table.report("files")
        )
        if not {"order_id", "order_date"} <= exports.columns:
            raise NoUsableDataError("there is no readable order export among the files")
        table.recover()
        table.replace(
            merge_exports(exports.identified_rows(), in_place=True, folder=scratch_dir),
            table.months(),
        )
        file_report_df = checkpoint(exports.files)
    result = Loaded(*table.size(), file_report_df)
    log.info(
        "Loaded %d lines of %d orders into %s", result.lines, result.orders, table.path
    )
    return result


def prune_exports(
    raw_df: DataFrame, listing_df: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write `raw_df` to a new table, excluding rows from superseded downloads. Return each file's classification."""
    classified_df = checkpoint(classify_downloads(listing_df, rules))
    drop_superseded(raw_df, classified_df).selectExpr(*RAW_SCHEMA.names).write.parquet(
        path
    )
    log.info(
        "Left %d superseded downloads out of %s", count_superseded(classified_df), path
    )
    row_counts_df = raw_df.groupBy(raw_df.source_file.alias("file_name")).agg(
        count("*").alias("row_count")
    )
    return classified_df.join(row_counts_df, "file_name", "left").withColumn(
        "row_count", zeroifnull("row_count")
    )


def import_plans(plan_files_df: DataFrame, folder: str) -> DataFrame:
    """Write the defaults, targets, holders and quotas from all plan files to new tables. Return all entries.

    A file that is not a JSON object yields only a default target and is recorded in the `broken` table.
    """
    plans_df = checkpoint(parse_plans(plan_files_df))
    malformed_df = plans_df.filter("is_broken").select("file_name")
    malformed_df.write.parquet(f"{folder}/broken")
    if malformed_count := malformed_df.count():
        log.warning(
            "%d plan files are broken; each is listed in %s/broken",
            malformed_count,
            folder,
        )
    entries_df = plans_df.select("file_name", inline("entries"))

    def write_plan_table(table_name: str) -> None:
        kind, columns = PLAN_TABLES[table_name]
        table_df = entries_df.filter(entries_df.kind == kind).select(
            "file_name", *columns
        )
        table_df.write.parquet(f"{folder}/{table_name}")

    run_concurrently(
        plan_files_df.sparkSession,
        *(partial(write_plan_table, table_name) for table_name in PLAN_TABLES),
    )
    return entries_df
