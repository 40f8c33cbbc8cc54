"""Reports for multiple stores that share an export folder. All stores are processed together in a few Spark queries."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from orderloom.functions import measures
from orderloom.functions.dates import day_of, month_start
from orderloom.functions.numeric import truncate_or_zero, integer_divide
from orderloom.operators.customers import customer_mix_aggregates
from orderloom.operators.joins import combine_summaries, skew_join
from orderloom.operators.lines import merge_exports, order_headers, valid_lines
from orderloom.operators.targets import month_aggregates
from orderloom.periods import Period
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.shop import CORE_COLUMNS
from orderloom.sources.documents import Document, ReportDraft
from orderloom.sources.downloads import (
    count_superseded,
    is_misnamed,
    classify_downloads,
    drop_superseded,
)
from orderloom.sources.export_files import IDENTITY_COLUMNS, Exports, read_exports
from orderloom.sources.storage import (
    checkpoint,
    exists,
    empty_dataframe,
    scratch_folder,
    store,
)

log = logging.getLogger(__name__)

SUMMARY = "stores.json"
REVIEW = "stores_review.json"

REVIEW_SCHEMA = """
    store string, order_month date, rev bigint, orders bigint, aov bigint, customers bigint, new_customers bigint,
    returning_customers bigint, new_pct double, orders_per_customer double, new_aov bigint, returning_aov bigint
"""


def extract_store_name(file_name_col: str) -> Column:
    """Extract the store name, which is the part of the file name before the first underscore."""
    return substring_index(file_name_col, "_", 1).alias("store")


def _merge_store_lines(exports: Exports) -> DataFrame:
    """Merge the order lines of all stores, prefixing order IDs with the store name to avoid key collisions."""
    column_flags_df = exports.files.groupBy(extract_store_name("source_file")).agg(
        *[
            bool_or(array_contains("known_columns", name)).alias(f"has_{name}")
            for name in IDENTITY_COLUMNS
        ]
    )
    customer_id = expr(
        f"CASE {' '.join(f'WHEN has_{name} THEN {name}' for name in IDENTITY_COLUMNS)} END"
    )
    rows_df = skew_join(
        exports.rows.select("*", extract_store_name("source_file")),
        column_flags_df,
        "store",
    )
    rows_df = rows_df.withColumns(
        {"customer_id": customer_id, "order_id": concat("store", lit("_"), "order_id")}
    )
    return merge_exports(rows_df).select(
        extract_store_name("source_file"), *CORE_COLUMNS, "order_total", "customer_id"
    )


def _aggregate_month_to_date(lines_df: DataFrame, rules: Rules) -> list[DataFrame]:
    """Return two per-store DataFrames: line count and report day, and sales and customers for that day's month."""
    report_days_df = checkpoint(
        lines_df.groupBy("store").agg(
            count("*").alias("line_count"), F.max(day_of()).alias("report_day")
        )
    )
    is_current_month = col("order_month") == month_start("report_day")
    orders_df = skew_join(
        order_headers(valid_lines(lines_df, rules)), report_days_df, "store"
    )
    customers_df = (
        orders_df.withColumn("order_total", when(is_current_month, col("order_total")))
        .groupBy("store", "customer_id")
        .agg(
            measures.exact_rev(),
            measures.orders(),
            bool_and(is_current_month).alias("is_new"),
        )
        .filter("orders > 0")
        .withColumn("is_new", when(isnotnull("customer_id"), col("is_new")))
    )
    sales_aggs = measures.exact_rev("exact_rev"), F.sum("orders").alias("orders")
    return [
        report_days_df,
        customers_df.groupBy("store").agg(*sales_aggs, *customer_mix_aggregates()),
    ]


def _summarise_stores(
    file_status_df: DataFrame, lines_df: DataFrame, rules: Rules
) -> DataFrame:
    file_counts_df = file_status_df.groupBy("store").agg(
        count("*").alias("files"),
        count("superseded_by").alias("files_dropped"),
        F.sum("row_count").alias("raw_rows"),
    )
    return combine_summaries(
        file_counts_df, *_aggregate_month_to_date(lines_df, rules), keys=["store"]
    ).select(
        "store",
        *[
            truncate_or_zero(name).alias(name)
            for name in ("files", "files_dropped", "raw_rows", "line_count")
        ],
        "report_day",
        truncate_or_zero("exact_rev").alias("rev"),
        truncate_or_zero("orders").alias("orders"),
        integer_divide("exact_rev", "orders").alias("aov"),
        *[
            truncate_or_zero(name).alias(name)
            for name in ("new_customers", "returning_customers")
        ],
    )


def _read_stores(
    files_df: DataFrame, folder: str, scratch_dir: str, rules: Rules
) -> tuple[DataFrame, DataFrame, int]:
    """Return the merged lines of all stores, the status of each file, and the number of superseded files."""
    classified_df = checkpoint(
        classify_downloads(files_df, rules, prefix=extract_store_name("file_name"))
    )
    exports = read_exports(
        drop_superseded(files_df, classified_df, "file_name"),
        folder=scratch_dir,
        report=f"{folder}/files",
    )
    read_results_df = exports.files.selectExpr(
        "source_file AS file_name", "row_count", "problem"
    )
    file_status_df = classified_df.join(read_results_df, "file_name", "left").select(
        extract_store_name("file_name"),
        "file_name",
        "superseded_by",
        is_misnamed().alias("misnamed"),
        "row_count",
        "problem",
    )
    return (
        store(_merge_store_lines(exports), scratch_dir),
        file_status_df,
        count_superseded(classified_df),
    )


def refresh_stores(
    files_df: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> Document:
    """Publish month-to-date metrics to `folder` for every store with a file, even if it has no usable export.

    Each store is treated as a separate shop, and its name overrides the download prefix in `rules`. Alongside the
    `stores` section, the `files` section reports whether each file was superseded, misnamed or unreadable.
    """
    spark = files_df.sparkSession
    with scratch_folder(spark) as scratch_dir:
        lines_df, file_status_df, superseded_count = _read_stores(
            files_df, folder, scratch_dir, rules
        )
        draft = ReportDraft(
            spark,
            scratch_dir,
            {"files_dropped": superseded_count},
            growing=("stores", "files"),
        )
        draft.add(
            {
                "stores": lambda: _summarise_stores(file_status_df, lines_df, rules),
                "files": lambda: file_status_df,
            }
        )
        return draft.publish(f"{folder}/{SUMMARY}")


def _aggregate_closed_months(
    lines_df: DataFrame, closed_period: Period, rules: Rules
) -> DataFrame:
    """Aggregate `closed_period` by store and month. New customers are identified from each store's full history."""
    grouped_orders = order_headers(valid_lines(lines_df, rules)).groupBy(
        "store", "customer_id", "order_month"
    )
    month = col("order_month")
    first_month = F.min("order_month").over(Window.partitionBy("store", "customer_id"))
    return (
        grouped_orders.agg(measures.orders(), measures.exact_rev())
        .withColumn("is_new", when(isnotnull("customer_id"), month == first_month))
        .filter(
            (month >= closed_period.start.date()) & (month < closed_period.end.date())
        )
        .groupBy("store", "order_month")
        .agg(*month_aggregates())
    )


def _find_exclusions(
    file_status_df: DataFrame, lines_df: DataFrame, monthly_df: DataFrame
) -> DataFrame:
    """Return (store, file_name, reason) for files and stores excluded from the review. Stores have a null file_name."""
    reason = coalesce(concat(lit("superseded by "), "superseded_by"), "problem").alias(
        "reason"
    )
    stores_df = combine_summaries(
        file_status_df.select("store"),
        lines_df.selectExpr("store", "true AS has_lines"),
        monthly_df.selectExpr("store", "true AS is_reviewed"),
        keys=["store"],
    )
    excluded_stores_df = stores_df.filter("is_reviewed IS NULL").selectExpr(
        "store", "NULL", "if(has_lines, 'no closed month', 'no usable export')"
    )
    return (
        file_status_df.select("store", "file_name", reason)
        .filter("reason IS NOT NULL")
        .union(excluded_stores_df)
    )


def review_stores(
    files_df: DataFrame, folder: str, run_day: date, rules: Rules = DEFAULT_RULES
) -> Document | None:
    """Overwrite the review in `folder`. Its `months` section covers each store's closed months as of `run_day`.

    Stores are read as in `refresh_stores`. Superseded or unreadable files, and stores with no usable export or no
    closed month, are appended to the `left_out` table in `folder`. Nothing is published if no store has a closed month.
    """
    spark = files_df.sparkSession
    exclusions_path = f"{folder}/left_out"
    with scratch_folder(spark) as scratch_dir:
        lines_df, file_status_df, superseded_count = _read_stores(
            files_df, folder, scratch_dir, rules
        )
        monthly_df = store(
            _aggregate_closed_months(lines_df, Period.closed_on(run_day), rules),
            scratch_dir,
        )
        exclusions_df = store(
            _find_exclusions(file_status_df, lines_df, monthly_df), scratch_dir
        )
        exclusions_df.withColumn("run_at", current_timestamp()).write.parquet(
            exclusions_path, mode="append"
        )
        file_count, total_count = exclusions_df.agg(
            count("file_name"), count("*")
        ).first()
        if total_count:
            log.warning(
                "Left out %d files and %d stores; each is listed in %s",
                file_count,
                total_count - file_count,
                exclusions_path,
            )
        if monthly_df.isEmpty():
            log.warning(
                "No store has a closed month on %s; there is no review to publish",
                run_day,
            )
            return None
        draft = ReportDraft(
            spark,
            scratch_dir,
            {"run_day": str(run_day), "files_dropped": superseded_count},
            growing=("months",),
        )
        draft.add({"months": lambda: monthly_df})
        return draft.publish(f"{folder}/{REVIEW}")


def read_store_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `months` section of the review in `folder`, or an empty DataFrame if there is no review."""
    if not exists(spark, f"{folder}/{REVIEW}"):
        return empty_dataframe(spark, StructType.fromDDL(REVIEW_SCHEMA))
    return Document.load(spark, f"{folder}/{REVIEW}").table("months")
