"""Job runners for a data folder. Each writes to a new folder and returns the output read back from it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from orderloom.jobs import archive, compaction, daily, load, monthly, stores, upsert
from orderloom.jobs.backfill import backfill
from orderloom.jobs.refresh import RefreshJob
from orderloom.operators.customers import customer_months
from orderloom.operators.lines import filter_by_periods, merge_exports
from orderloom.operators.reorders import extract_order_links
from orderloom.operators.targets import month_aggregates
from orderloom.plans.exports import LINE_SUMMARY_COLUMNS
from orderloom.schema import HEADER_COLUMNS
from orderloom.sources.documents import Document
from orderloom.sources.month_table import MonthTable
from orderloom.sources.plan_files import read_current_plan
from orderloom.sources.retention import month_versions
from orderloom.sources.storage import new_folder, scratch_folder
from orderloom.sources.tables import DataFolder, load_shop, load_shop_with_plan
from orderloom.summaries import StoredShop, Summaries


def _copy_archive(spark: SparkSession, data_dir: str) -> MonthTable:
    """Create a writable copy of the data folder's archive."""
    archive_copy = MonthTable.of_archive(spark, new_folder(spark, "archive"))
    archive_copy.replace(DataFolder(spark, data_dir).archived_lines())
    return archive_copy


def load_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox files into a line table partitioned by month."""
    table = MonthTable.of_lines(spark, new_folder(spark, "lines"))
    load.load_exports(DataFolder(spark, data_dir).inbox_files(), table)
    return table.read().select(*LINE_SUMMARY_COLUMNS, "source_file", "order_month")


def upsert_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged lines to a table, then upsert the inbox files into it."""
    table = MonthTable.of_lines(spark, new_folder(spark, "lines"))
    table.replace(load_shop(spark, data_dir).whole_lines)
    upsert_result = upsert.upsert_exports(
        DataFolder(spark, data_dir).inbox_files(), table, new_folder(spark, "upsert")
    )
    return upsert.with_upsert_outcomes(table.read(), upsert_result).select(
        *LINE_SUMMARY_COLUMNS, "source_file", "order_month", "outcome"
    )


def expire_replaced_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the line table by quarter, one run per year, and return the status of each month partition version."""
    folder = DataFolder(spark, data_dir)
    table = MonthTable.of_lines(spark, new_folder(spark, "lines"))
    backfill(folder.export_lines(), folder.export_files(), table)
    return month_versions(table).withColumns(
        {name: to_date(name) for name in ("written_by", "replaced_by")}
    )


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summaries without the latest export, then upsert that export and refresh them.

    Returns monthly metrics from the summaries, with a `rebuilt` flag for months that were recomputed.
    """
    folder = DataFolder(spark, data_dir)
    table = MonthTable.of_lines(spark, new_folder(spark, "lines"))
    (latest_file,) = (
        folder.export_files()
        .selectExpr("max_by(file_name, struct(modified_at, file_name))")
        .first()
    )
    is_latest_file = col("source_file").eqNullSafe(latest_file)
    table.replace(
        merge_exports(folder.export_lines().filter(~is_latest_file), in_place=True)
    )
    Summaries(table).refresh()
    with scratch_folder(spark) as scratch_dir:
        incoming_df = merge_exports(
            folder.export_lines().filter(is_latest_file),
            in_place=True,
            folder=scratch_dir,
        )
        upsert.upsert_lines(table, incoming_df, scratch_dir, delivery=latest_file)
    shop = StoredShop(table).prepared(new_folder(spark, "report"))
    monthly_df = (
        customer_months(shop, shop.orders)
        .groupBy("order_month")
        .agg(*month_aggregates())
    )
    return monthly_df.withColumn("rebuilt", col("order_month").isin(*shop.rebuilt))


def bucketed_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines bucketed by order, one bucket per core, and derive order headers without a shuffle."""
    table = MonthTable.of_lines(spark, new_folder(spark, "lines"))
    table.use_buckets(spark.sparkContext.defaultParallelism)
    table.replace(load_shop(spark, data_dir).whole_lines)
    return StoredShop(table).orders.select("order_id", *HEADER_COLUMNS)


def mentioned_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line table, then look up all lines of the orders referenced in the report month's notes."""
    table = MonthTable.of_lines(spark, new_folder(spark, "lines"))
    table.replace(load_shop(spark, data_dir).whole_lines)
    shop = StoredShop(table)
    mentioned_ids_df = extract_order_links(
        filter_by_periods(shop.lines, shop.clock.this_month)
    ).selectExpr("mentioned AS order_id")
    return shop.lines_of_orders(mentioned_ids_df).select(
        *LINE_SUMMARY_COLUMNS, "order_month"
    )


def prune_superseded_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export rows, excluding superseded downloads, and return each file's pruning status."""
    folder = DataFolder(spark, data_dir)
    return load.prune_exports(
        folder.export_lines(),
        folder.export_files(),
        new_folder(spark, "pruned-exports"),
    )


def import_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales plan files as tables, and return their entries."""
    return load.import_plans(
        DataFolder(spark, data_dir).plan_files(), new_folder(spark, "plans")
    )


def archive_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the last two closed months if not already archived, and return the full archive."""
    shop = load_shop(spark, data_dir)
    table = _copy_archive(spark, data_dir)
    archive.archive_month(shop, table)
    archive.archive_month(shop, table, f"{shop.clock.last_months(3)[0]:%Y-%m}")
    return table.read().select("order_month", *LINE_SUMMARY_COLUMNS)


def restate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the last two closed months from the current exports, and return the full archive."""
    shop = load_shop(spark, data_dir)
    table = _copy_archive(spark, data_dir)
    archive.restate_months(
        shop, table, [f"{month:%Y-%m}" for month in shop.clock.last_months(3)[:2]]
    )
    return table.read().select("order_month", *LINE_SUMMARY_COLUMNS)


def compact_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact last month's files into the archive, and return the line table rebuilt without those files."""
    table = MonthTable.of_lines(spark, new_folder(spark, "lines"))
    compaction.compact_month(
        load_shop(spark, data_dir), _copy_archive(spark, data_dir), table
    )
    return table.read().select(*LINE_SUMMARY_COLUMNS, "source_file", "order_month")


def multi_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return month-to-date metrics for all stores in the inbox."""
    summary = stores.refresh_stores(
        DataFolder(spark, data_dir).inbox_files(), new_folder(spark, "reports")
    )
    return summary.table("stores")


def multi_store_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return closed-month summaries for all stores in the inbox, as of its latest file."""
    files_df = DataFolder(spark, data_dir).inbox_files()
    reports_dir = new_folder(spark, "reports")
    stores.review_stores(
        files_df,
        reports_dir,
        (files_df.agg(F.max("modified_at")).first()[0] or datetime.now()).date(),
    )
    return stores.read_store_review(spark, reports_dir)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard, and return its summary KPIs."""
    reports_dir = new_folder(spark, "reports")
    daily.run_daily_report(
        load_shop_with_plan(spark, data_dir),
        _copy_archive(spark, data_dir),
        reports_dir,
        datetime.now(),
    )
    return daily.summarise_dashboard(
        Document.load(spark, f"{reports_dir}/{daily.LATEST_DASHBOARD_FILE}")
    )


def monthly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly review, and return summary KPIs for each closed month."""
    reports_dir = new_folder(spark, "reports")
    monthly.monthly_review(
        load_shop_with_plan(spark, data_dir), reports_dir, datetime.now()
    )
    return monthly.read_monthly_summaries(spark, reports_dir)


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh as of the latest file arrival, then a catch-up run, and return the run log."""
    folder = DataFolder(spark, data_dir)
    refresh_job = RefreshJob(
        _copy_archive(spark, data_dir),
        new_folder(spark, "reports"),
        read_current_plan(folder.plan_files()),
    )
    inputs = (
        folder.export_lines(),
        folder.export_files(),
        folder.last_arrival() or datetime.now(),
    )
    refresh_job.run(*inputs)
    refresh_job.run(*inputs, catch_up=True)
    return refresh_job.finished_runs()
