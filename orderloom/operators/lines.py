"""Transform raw export rows into the merged lines, sales, orders and customers that every report builds on.

An export has one row per order line, with the order header repeated on each. Exports overlap, so lines are
deduplicated by keeping the last version in load order.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    hour,
    isnull,
    min_by,
    struct,
    trunc,
    weekday,
    when,
    zeroifnull,
)

from orderloom.functions.dates import days_in_month, month_start
from orderloom.functions.parsing import parse_amount, parse_timestamp
from orderloom.functions.status import is_sale
from orderloom.functions.text import build_alternation_regex, any_of, contains_any
from orderloom.operators.ranking import first_within
from orderloom.operators.row_sets import filter_by_position
from orderloom.periods import Period
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.schema import (
    AMOUNT_COLUMNS,
    EXPORT_COLUMNS,
    LINE_KEY,
    LINE_SCHEMA,
    ORIGIN_COLUMNS,
)

LINE_FACTS = ("line_count", "product_lines", "last_line_ts")


def file_order(source_file: str = "source_file") -> list[Column]:
    """Return sort keys for export files: historical CSV files first, then all others, each sorted by name."""
    file_name = col(source_file)
    return [~file_name.endswith(".csv"), file_name]


def load_order() -> list[Column]:
    """Return sort keys for export rows: by file, then by position in the file."""
    return [*file_order(), col("row_id")]


def _reverse_load_order() -> list[Column]:
    return [key.desc() for key in load_order()]


def _normalise_raw_rows(
    raw: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Add `order_ts` to raw rows, convert empty text fields to null and fill missing columns with null."""
    existing_cols = set(raw.columns)
    cols_to_parse = {"order_date", "member_since", *AMOUNT_COLUMNS}

    def build_select_expr(name: str) -> str:
        if name not in existing_cols:
            return f"CAST(NULL AS string) AS {name}"
        return (
            name
            if name in cols_to_parse
            else f"if({name} = '', NULL, {name}) AS {name}"
        )

    return raw.selectExpr(*ORIGIN_COLUMNS, *map(build_select_expr, columns)).withColumn(
        "order_ts", parse_timestamp(col("order_date"))
    )


def _typed_columns() -> dict[str, Column]:
    return {
        **{name: zeroifnull(parse_amount(col(name))) for name in AMOUNT_COLUMNS},
        "member_since": parse_timestamp(col("member_since")),
        "order_month": month_start(),
    }


def validate_rows(raw: DataFrame) -> DataFrame:
    """Parse every raw row, adding a validation `verdict` and `zeroed_numbers`, the count of amounts defaulted to 0."""
    zeroed_count = sum(
        parse_amount(col(name)).isNull().cast("int") for name in AMOUNT_COLUMNS
    )
    status = (
        when(isnull("order_id"), "no_order_id")
        .when(isnull("order_ts"), "bad_date")
        .otherwise("ok")
    )
    return (
        _normalise_raw_rows(raw)
        .withColumns({"zeroed_numbers": zeroed_count, "verdict": status})
        .withColumns(_typed_columns())
    )


def deduplicate_lines(versions: DataFrame) -> DataFrame:
    """Keep the last version of each line in load order, ignoring rows without an order ID or a valid timestamp.

    Null timestamps are ranked last and dropped afterwards; filtering first would parse every date twice.
    """
    latest = first_within(
        versions, LINE_KEY, [isnull("order_ts"), *_reverse_load_order()]
    )
    return latest.filter("order_id IS NOT NULL AND order_ts IS NOT NULL")


def merge_exports(
    raw: DataFrame, in_place: bool = False, folder: str | None = None
) -> DataFrame:
    """Return one typed row per order line, regardless of status. Amounts are parsed only after deduplication.

    Use `in_place` when the next step reads most columns. It finds the latest versions eagerly by shuffling only the
    keys, then filters `raw` by row position. Positions are stored in the scratch `folder` if given, else checkpointed.
    """
    versions = _normalise_raw_rows(raw)
    latest = deduplicate_lines(versions)
    if in_place:
        latest = filter_by_position(versions, latest, folder)
    return latest.withColumns(_typed_columns()).selectExpr(*LINE_SCHEMA.names)


def latest_order_ts(lines: DataFrame) -> datetime | None:
    """Return the latest order timestamp in `lines`, or None if it is empty."""
    return lines.agg(F.max("order_ts")).first()[0]


def latest_merged_ts(raw: DataFrame) -> datetime | None:
    """Return the latest order timestamp that would remain after deduplicating `raw`.

    The latest raw row is nearly always retained, which two scans can confirm without a shuffle.
    Falls back to full deduplication only if a later version changed that line's timestamp.
    """
    normalised = _normalise_raw_rows(raw, (*LINE_KEY, "order_date")).filter(
        "order_id IS NOT NULL"
    )
    latest_row = (
        normalised.select("order_ts", *LINE_KEY).orderBy(desc("order_ts")).first()
    )
    if latest_row is None or latest_row.order_ts is None:
        return None
    versions = normalised.filter(
        col("order_ts").isNotNull() & (col("order_id") == latest_row.order_id)
    ).filter(
        col("product_name").eqNullSafe(latest_row.product_name)
        & col("variant").eqNullSafe(latest_row.variant)
    )
    if (
        versions.orderBy(*_reverse_load_order()).select("order_ts").first().order_ts
        == latest_row.order_ts
    ):
        return latest_row.order_ts
    return latest_order_ts(deduplicate_lines(normalised))


def valid_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter merged lines to sales. Filtering before the merge would keep stale versions of cancelled lines."""
    return lines.filter(is_sale(rules))


def is_merchandise(rules: Rules) -> Column:
    """Return a predicate for merchandise lines, excluding packaging, fees, services, gifts and placeholders."""
    return ~col("product_name").rlike(
        build_alternation_regex(rules.non_merchandise_words)
    )


def merchandise_lines(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter sale lines to merchandise."""
    return sales.filter(is_merchandise(rules))


def order_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each order in load order, so that the repeated order total is counted once."""
    return first_within(lines, ["order_id"], load_order())


def order_summaries(
    lines: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each order's header `columns`, `line_count`, `product_lines` (non-null product names) and `last_line_ts`.

    These and any `extra_aggs` share one aggregation. Spark cannot prune the header struct afterwards, so `columns`
    must be listed explicitly.
    """
    orders = lines.groupBy("order_id").agg(
        min_by(struct(*columns), struct(*load_order())).alias("header"),
        count("*").alias("line_count"),
        count("product_name").alias("product_lines"),
        F.max("order_ts").alias("last_line_ts"),
        *extra_aggs,
    )
    return orders.select("order_id", "header.*", *orders.columns[2:])


def exclude_guests(df: DataFrame) -> DataFrame:
    """Drop guest rows (null `customer_id`), which are excluded from all customer metrics."""
    return df.filter("customer_id IS NOT NULL")


def customer_lifetimes(orders: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's first and last order timestamps, order count, total spend and first order total."""
    return (
        exclude_guests(orders)
        .groupBy("customer_id", *also_by)
        .agg(
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
            count("*").alias("orders"),
            F.sum("order_total").alias("spend"),
            min_by("order_total", struct("order_ts", "order_id")).alias("first_total"),
        )
    )


def merge_monthly_lifetimes(by_month: DataFrame) -> DataFrame:
    """Roll up monthly `customer_lifetimes` aggregates to one row per customer."""
    return by_month.groupBy("customer_id").agg(
        F.min("first_order_ts").alias("first_order_ts"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.sum("orders").alias("orders"),
        F.sum("spend").cast(by_month.schema["spend"].dataType).alias("spend"),
        min_by("first_total", "first_order_ts").alias("first_total"),
    )


def filter_by_periods(df: DataFrame, *periods: Period) -> DataFrame:
    """Return rows dated in any of `periods`. The `order_month` predicate enables partition pruning on stored tables."""
    month = col("order_month")
    month_filter = any_of(
        month.between(period.start.date().replace(day=1), period.end.date())
        for period in periods
    )
    return df.filter(month_filter & any_of(period.holds() for period in periods))


def filter_raw_by_periods(raw: DataFrame, *periods: Period) -> DataFrame:
    """Return raw rows dated in any of `periods`. A substring pre-filter on the year avoids parsing most dates."""
    years = {
        str(year)
        for period in periods
        for year in range(period.start.year, period.end.year + 1)
    }
    raw_date = col("order_date")
    candidates = raw.filter(contains_any(raw_date, sorted(years))).withColumn(
        "order_ts", parse_timestamp(raw_date)
    )
    return candidates.filter(any_of(period.holds() for period in periods))


def with_periods(df: DataFrame) -> DataFrame:
    """Add calendar columns derived from `order_ts` for report grouping and period comparisons."""
    quarter = trunc("order_ts", "quarter")
    return df.withColumns(
        {
            "next_month": add_months("order_month", 1),
            "previous_month": add_months("order_month", -1),
            "days_in_month": days_in_month("order_month"),
            "quarter_start": quarter,
            "next_quarter": add_months(quarter, 3),
            "previous_quarter": add_months(quarter, -3),
            "week_start": trunc("order_ts", "week"),
            "weekday": weekday("order_ts"),
            "order_hour": hour("order_ts"),
        }
    )
