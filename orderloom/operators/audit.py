"""Data quality checks: freshness, per-file ingestion counts and late-arriving changes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    desc,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from orderloom.functions import measures
from orderloom.functions.dates import (
    days_between,
    end_of_day,
    days_in_month,
    month_start,
    seconds_between,
    timestamp_ntz_literal,
)
from orderloom.functions.numeric import truncate_or_zero
from orderloom.functions.status import is_cancelled, is_sale, line_state
from orderloom.functions.text import is_blank
from orderloom.operators.joins import combine_summaries, skew_join, stack
from orderloom.operators.lines import validate_rows
from orderloom.operators.ranking import first_within
from orderloom.periods import Period, midnight
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.schema import EXPORT_COLUMNS
from orderloom.shop import ExportShop, Shop
from orderloom.sources.export_files import Exports


def _latest_timestamps(shop: Shop) -> DataFrame:
    """Return one row with the report day and the timestamps of the latest order line and the latest sale."""
    sold_at = when(is_sale(shop.rules), col("order_ts"))
    latest = shop.newest_lines().agg(
        F.max("order_ts").alias("newest_line_ts"), F.max(sold_at).alias("sale_ts")
    )
    day = lit(shop.as_of) if shop.as_of else latest.newest_line_ts.cast("date")
    return latest.select(
        day.alias("report_day"),
        "newest_line_ts",
        coalesce("sale_ts", end_of_day(day)).alias("newest_sale_ts"),
    )


def report_clock(shop: Shop) -> DataFrame:
    """Return the report day and its boundaries, or no rows if the shop has no order lines and no `as_of` date."""
    return (
        _latest_timestamps(shop)
        .filter("report_day IS NOT NULL")
        .select(
            "report_day",
            end_of_day(col("report_day")).alias("eod"),
            month_start("report_day").alias("report_month"),
            dayofmonth("report_day").alias("days_elapsed"),
            days_in_month("report_day").alias("days_in_month"),
            "newest_line_ts",
            "newest_sale_ts",
        )
    )


def data_freshness(shop: Shop, now: datetime | None) -> DataFrame:
    """Report the age of the latest sale as of `now`. More than a day suggests that downloads are failing."""
    checked_at = timestamp_ntz_literal(now) if now else lit(None).cast("timestamp_ntz")
    age_hours = greatest(
        seconds_between(col("newest_sale_ts"), checked_at) / 3600, lit(0.0)
    )
    return _latest_timestamps(shop).select(
        checked_at.alias("checked_at"),
        "newest_sale_ts",
        age_hours.alias("stale_hours"),
        (age_hours > shop.rules.stale_hours).alias("is_stale"),
    )


def inbox_audit(exports: Exports) -> DataFrame:
    """Report total and valid row counts, missing columns and any read error for each export file.

    Review files without a payment status column before loading, as all their lines will be treated as paid.
    """
    valid_counts = (
        validate_rows(exports.rows)
        .groupBy("source_file")
        .agg(expr("count_if(verdict = 'ok')").alias("usable"))
    )
    missing_columns = array_join(
        array_except(lit(list(EXPORT_COLUMNS)), "known_columns"), ", "
    )
    return exports.files.join(valid_counts, "source_file", "left").select(
        "source_file",
        "row_count",
        zeroifnull("usable").alias("usable_rows"),
        array_contains("known_columns", "payment_status").alias("has_payment_status"),
        when(isnull("problem"), missing_columns).alias("missing_columns"),
        "problem",
    )


def ingest_audit(exports: ExportShop, listing: DataFrame) -> DataFrame:
    """Report raw, dropped and retained row counts and the resulting sales, per export file and in total."""
    shop = exports.pinned("customer_id")
    file_rollup = validate_rows(exports.rows).rollup("source_file")
    summaries = [
        listing.selectExpr("file_name AS source_file"),
        file_rollup.agg(
            count("*").alias("raw_rows"),
            expr("count_if(verdict <> 'ok')").alias("dropped_rows"),
        ),
        shop.lines.rollup("source_file").agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("all_orders"),
            count_if(is_blank("payment_status")).alias("blank_payment_lines"),
        ),
        shop.orders.rollup("source_file").agg(
            count("*").alias("sale_orders"),
            measures.customers(),
            F.min("order_ts").alias("first_sale_ts"),
            F.max("order_ts").alias("last_sale_ts"),
        ),
        exports.deductions.agg(
            count("*").alias("adjusted_orders"),
            truncate_or_zero(F.sum("deduction")).alias("deducted"),
        ),
    ]
    count_columns = [
        "raw_rows",
        "dropped_rows",
        "line_count",
        "all_orders",
        "blank_payment_lines",
        "sale_orders",
        "customers",
    ]
    return combine_summaries(*summaries, keys=["source_file"]).fillna(0, count_columns)


def restatement_delta(shop: Shop, archive: DataFrame) -> DataFrame:
    """Return the archived orders that a restatement would change, with the revenue difference for each."""
    months = sorted(archive.agg(collect_set("order_month")).first()[0])
    periods = (
        [Period(midnight(months[0]), Period.months(months[-1]).end)] if months else []
    )
    sides = {
        "old": archive,
        "new": shop.lines_around(*periods).filter(col("order_month").isin(months)),
    }
    sale_total = when(is_sale(shop.rules), zeroifnull("order_total")).alias(
        "sale_total"
    )
    cancelled = is_cancelled(shop.rules).alias("cancelled")
    lines = stack(
        df.select(
            "order_month", "order_id", lit(side).alias("side"), sale_total, cancelled
        )
        for side, df in sides.items()
    )
    states, revenues, line_counts = [], [], []
    for side in sides:
        line_count, total, any_cancelled = (
            expr(f"{aggregate} FILTER (WHERE side = '{side}')")
            for aggregate in ("count(*)", "max(sale_total)", "bool_or(cancelled)")
        )
        state = (
            when(line_count == 0, "absent")
            .when(total.isNotNull(), "sale")
            .when(any_cancelled, "cancelled")
        )
        states.append(state.otherwise("unpaid").alias(f"{side}_state"))
        revenues.append(zeroifnull(total).alias(f"{side}_rev"))
        line_counts.append(line_count.alias(f"{side}_lines"))
    return (
        lines.groupBy("order_month", "order_id")
        .agg(*states, *revenues, *line_counts)
        .filter(
            "old_state <> new_state OR old_rev <> new_rev OR old_lines <> new_lines"
        )
        .withColumn("rev_change", expr("CAST(new_rev - old_rev AS decimal(18,2))"))
    )


def order_status_changes(
    raw: DataFrame, listing: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect payments, refunds and late cancellations across successive exports, with the delay of each in days.

    Orders are first deduplicated to one row per file, so a window partition never has more rows than there are files.
    """
    valid_rows = validate_rows(raw).filter("verdict = 'ok'")
    snapshots = first_within(
        valid_rows, ["order_id", "source_file"], [desc("row_id")]
    ).select(
        "order_id", "source_file", "order_ts", line_state(rules).alias("new_state")
    )
    files = listing.selectExpr("file_name AS source_file", "modified_at AS seen_at")
    order_window = Window.partitionBy("order_id").orderBy("seen_at", "source_file")
    days_late = greatest(days_between(col("order_ts"), col("seen_at")), lit(0))
    return (
        skew_join(snapshots, files, "source_file")
        .withColumn("old_state", lag("new_state").over(order_window))
        .filter("old_state <> new_state")
        .select(
            "order_id",
            "source_file",
            "seen_at",
            "old_state",
            "new_state",
            days_late.alias("days_late"),
        )
    )
