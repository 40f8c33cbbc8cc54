"""Point-in-time monthly metrics, as of each day on which exports arrived.

Recomputing the full history for each day would cost O(rows * days). Instead, every fact carries a validity interval
from `since` (inclusive) to `until` (exclusive), so the cost scales with the number of changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_set,
    explode,
    expr,
    lag,
    struct,
)

from orderloom.functions.dates import day_of
from orderloom.functions.numeric import truncate_or_zero
from orderloom.functions.status import is_sale
from orderloom.operators.joins import skew_join, stack
from orderloom.operators.lines import exclude_guests, load_order, validate_rows
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.schema import LINE_KEY
from orderloom.sources.storage import checkpoint

METRIC_COLUMNS = ("rev", "orders", "customers", "new_customers")
MAX_DATE_SQL = "DATE '9999-12-31'"


def resolve_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], value: Column, last: bool = False
) -> DataFrame:
    """Split each key's spans into disjoint intervals with the minimum active `value`, or the maximum if `last`.

    Spans with equal bounds are aggregated first, so the number of distinct dates bounds the list collected per key.
    """
    agg_fn, array_fn = (F.max, array_max) if last else (F.min, array_min)
    deduped = spans.groupBy(*keys, "since", "until").agg(agg_fn(value).alias("value"))
    collected = deduped.groupBy(*keys).agg(
        expr("collect_list(struct(since, until, value)) AS spans")
    )
    with_bounds = collected.withColumn(
        "bounds", expr("sort_array(array_union(spans.since, spans.until))")
    )
    intervals = with_bounds.selectExpr(
        "*",
        "inline(arrays_zip(bounds, slice(bounds, 2, size(bounds)))) AS (since, until)",
    )
    active_values = expr(
        "filter(spans, span -> span.since <= since AND since < span.until)"
    ).value
    resolved_value = explode(array_compact(array(array_fn(active_values))))
    return intervals.filter("until IS NOT NULL").select(
        *keys, "since", "until", resolved_value.alias("value")
    )


def _order_spans(raw: DataFrame, arrivals: DataFrame, rules: Rules) -> DataFrame:
    """Return each order's month, total and customer for the intervals in which it counted as a sale."""
    versions = skew_join(
        validate_rows(raw).filter("verdict = 'ok'"), arrivals, "source_file"
    )
    version = struct(
        *load_order(),
        is_sale(rules).alias("is_sale"),
        "order_month",
        "order_total",
        "customer_id",
    )
    lines = resolve_overlapping_spans(
        versions.withColumn("until", expr(MAX_DATE_SQL)), LINE_KEY, version, last=True
    )
    orders = resolve_overlapping_spans(
        lines.filter("value.is_sale"), ["order_id"], col("value")
    )
    return orders.select(
        "since", "until", "value.order_month", "value.order_total", "value.customer_id"
    )


def _spans_to_deltas(spans: DataFrame, **metrics: str) -> DataFrame:
    """Convert each span into deltas to its month's `metrics`: an addition at `since` and a retraction at `until`."""
    events = spans.selectExpr("*", "stack(2, since, 1, until, -1) AS (run_day, sign)")
    delta_exprs = (f"sign * {value} AS {name}" for name, value in metrics.items())
    return events.selectExpr("order_month", "run_day", *delta_exprs)


def revenue_revisions(
    raw: DataFrame, file_listing: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each month's metrics and revenue change as of every `run_day` on which a listed file arrived.

    A month appears from the first day on which it had an order. Rows from unlisted files are ignored.
    """
    arrivals = file_listing.select(
        file_listing.file_name.alias("source_file"),
        day_of("modified_at").alias("since"),
    )
    orders = checkpoint(_order_spans(raw, arrivals, rules))
    month = col("order_month")
    customers = checkpoint(
        resolve_overlapping_spans(
            exclude_guests(orders), ["customer_id", "order_month"], month
        )
    )
    first_months = resolve_overlapping_spans(
        customers, ["customer_id"], month
    ).withColumnRenamed("value", "order_month")

    run_days = arrivals.agg(collect_set("since")).scalar()
    months = (
        orders.groupBy(month)
        .agg(F.min("since").alias("opened"))
        .withColumn("days", run_days)
    )
    date_spine = months.selectExpr(
        "order_month", "explode(filter(days, day -> day >= opened)) AS run_day"
    )
    deltas = [
        _spans_to_deltas(orders, rev="order_total", orders="1"),
        _spans_to_deltas(customers, customers="1"),
        _spans_to_deltas(first_months, new_customers="1"),
    ]
    events = stack([date_spine, *deltas]).filter(f"run_day < {MAX_DATE_SQL}")
    daily_deltas = events.groupBy("run_day", month).agg(
        *[F.sum(name).alias(name) for name in METRIC_COLUMNS]
    )
    window = Window.partitionBy(month).orderBy("run_day")
    snapshots = daily_deltas.select(
        "run_day",
        month,
        *[
            truncate_or_zero(F.sum(name).over(window)).alias(name)
            for name in METRIC_COLUMNS
        ],
    )
    return snapshots.withColumn("rev_change", col("rev") - lag("rev").over(window))
