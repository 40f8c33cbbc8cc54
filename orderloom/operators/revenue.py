"""Daily, weekly, monthly and quarterly revenue with period-over-period comparisons."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    last_day,
    lit,
    struct,
    weekday,
    when,
    zeroifnull,
)

from orderloom.functions import measures
from orderloom.functions.dates import (
    day_of,
    date_range,
    month_start,
    timestamp_ntz_literal,
)
from orderloom.functions.nested import explode_records
from orderloom.functions.numeric import (
    pct,
    pct_of_positive,
    pct_or_null,
    truncate_or_zero,
    integer_divide,
)
from orderloom.operators.customers import customer_mix
from orderloom.operators.gaps import fill_missing_slots, add_placeholder_rows
from orderloom.operators.joins import combine_summaries
from orderloom.operators.lines import filter_by_periods
from orderloom.operators.reorders import credit_agents
from orderloom.periods import DAY, Period, add_months, quarter_start
from orderloom.shop import Shop, needs_report_day


def _period_aggregates(periods: Mapping[str, Period]) -> list[Column]:
    """Build one (rev, orders, aov) struct per named period, so overlapping periods are aggregated in one pass."""
    aggregates = []
    for name, period in periods.items():
        amount = when(period.holds(), col("order_total"))
        total, orders = F.sum(amount), count(amount)
        metrics = (
            truncate_or_zero(total).alias("rev"),
            orders.alias("orders"),
            integer_divide(total, orders).alias("aov"),
        )
        aggregates.append(struct(*metrics).alias(name))
    return aggregates


def compare_periods(shop: Shop, periods: Mapping[str, Period]) -> DataFrame:
    """Return one row per named period with its bounds, revenue, order count and average order value."""
    totals = shop.orders_in(*periods.values()).agg(*_period_aggregates(periods))
    period_rows = explode_records(
        {
            "period": name,
            "window_start": timestamp_ntz_literal(period.start),
            "window_end": timestamp_ntz_literal(period.end),
            "sums": totals[name],
        }
        for name, period in periods.items()
    )
    return totals.select(period_rows).select(
        "period", "window_start", "window_end", "sums.*"
    )


@needs_report_day
def week_comparison(shop: Shop) -> DataFrame:
    """Compare the week to date with the same number of weekdays last week and the same dates last year.

    The current week is clipped to the start of the month so that it reconciles with the monthly totals.
    """
    clock = shop.clock
    this_week = Period(clock.week_start, clock.eod + DAY)
    last_week_start = clock.week_start - 7 * DAY
    last_week = Period(
        last_week_start, last_week_start + (clock.day.weekday() + 1) * DAY
    )
    return compare_periods(
        shop,
        {
            "this_week": this_week,
            "last_week": last_week,
            "last_year": this_week.year_earlier(),
        },
    )


@needs_report_day
def trailing_24h(shop: Shop) -> DataFrame:
    """Compare the last 24 hours of data with the same hours a year earlier."""
    last_24h = shop.clock.last_24_hours
    return compare_periods(
        shop, {"last_24h": last_24h, "last_year": last_24h.year_earlier()}
    ).drop("aov")


@needs_report_day
def last_7_days(shop: Shop) -> DataFrame:
    """Compare revenue with the daily target for the last seven days, clipped to the report month."""
    today = shop.clock.day
    days = [today - offset * DAY for offset in range(min(7, today.day))]
    orders = shop.orders_in(Period.days(days[-1], today)).select(
        day_of().alias("order_day"), "order_total"
    )
    on_target = col("rev") >= shop.rules.daily_target
    week_window = Window.partitionBy(month_start("order_day"))
    return (
        add_placeholder_rows(orders, "order_day", days)
        .groupBy("order_day")
        .agg(measures.rev(), measures.orders())
        .withColumns(
            {
                "is_report_day": col("order_day") == today,
                "on_target": on_target,
                "days_on_target": count_if(on_target).over(week_window).cast("int"),
                "total_rev": F.sum("rev").over(week_window),
            }
        )
    )


@needs_report_day
def monthly_revenue_series(shop: Shop) -> DataFrame:
    """Return revenue for all 24 months of this year and last year."""
    first_month = date(shop.clock.day.year - 1, 1, 1)
    orders = filter_by_periods(shop.orders, Period.months(first_month, 24)).select(
        "order_month", "order_total"
    )
    return (
        add_placeholder_rows(
            orders,
            "order_month",
            (add_months(first_month, offset) for offset in range(24)),
        )
        .groupBy("order_month")
        .agg(measures.rev())
        .withColumn("is_current", col("order_month") == shop.clock.month)
    )


def closed_months(shop: Shop) -> DataFrame:
    """Return revenue and order counts for this year's completed months with sales, or for last December in January."""
    orders = shop.orders_in(Period.closed_on(shop.clock.day))
    return orders.groupBy("order_month").agg(measures.rev(), measures.orders())


def month_growth(shop: Shop) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth for each month."""
    month_offsets = {"rev": 0, "mom_rev": 1, "yoy_rev": 12}
    shifted_months = explode_records(
        {"order_month": F.add_months("order_month", offset), "role": role}
        for role, offset in month_offsets.items()
    )
    months = (
        shop.orders.groupBy("order_month")
        .agg(measures.rev())
        .select(shifted_months, "rev")
        .groupBy("order_month")
        .pivot("role", list(month_offsets))
        .max("rev")
        .filter("rev IS NOT NULL")
    )
    comparisons = []
    for name in ("mom", "yoy"):
        base = zeroifnull(f"{name}_rev")
        comparisons += [
            base.alias(f"{name}_rev"),
            pct_or_null(months.rev - base, base).alias(f"{name}_pct"),
        ]
    return months.select("order_month", "rev", *comparisons)


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Return `exact_rev` and `orders` for every calendar day of each month with orders."""
    days = orders.groupBy("order_month", day_of().alias("order_day")).agg(
        measures.exact_rev(), measures.orders()
    )
    return fill_missing_slots(
        days,
        ["order_month"],
        "order_day",
        date_range(col("order_month"), last_day("order_month")),
    )


def daily_cumulative(shop: Shop) -> DataFrame:
    """Return daily revenue and its running total within each month."""
    rev = truncate_or_zero("exact_rev")
    return daily_revenue(shop.orders).select(
        "order_day",
        "order_month",
        weekday("order_day").alias("weekday"),
        rev.alias("rev"),
        "orders",
        F.sum(rev)
        .over(Window.partitionBy("order_month").orderBy("order_day"))
        .alias("cumulative_rev"),
    )


def quarter_to_date(shop: Shop) -> DataFrame:
    """Compare the quarter up to the latest sale with the same period and the full quarter last year."""
    header_cols = ("order_ts", "order_month", "order_total")
    orders = shop.reuse(
        shop.order_summaries(*header_cols).select(*header_cols, "last_line_ts")
    )
    last_sale_day = shop.last_sale_day(orders)
    anchor = last_sale_day or shop.clock.day
    start = quarter_start(anchor)
    periods = {
        "so_far": Period.days(start, anchor),
        "same_span": Period.days(add_months(start, -12), add_months(anchor, -12)),
        "full": Period.months(add_months(start, -12), 3),
    }
    rev, same_span_rev, full_rev = (col(f"{name}.rev") for name in periods)
    period_orders = filter_by_periods(orders, periods["so_far"], periods["full"])
    summary = period_orders.agg(*_period_aggregates(periods)).select(
        lit(anchor).alias("anchor_day"),
        lit(start).alias("quarter_start"),
        lit((anchor - start).days + 1).alias("days_into"),
        lit((add_months(start, 3) - start).days).alias("days_total"),
        rev,
        "so_far.orders",
        same_span_rev.alias("same_span_rev"),
        col("same_span.orders").alias("same_span_orders"),
        full_rev.alias("full_rev"),
        col("full.orders").alias("full_orders"),
        pct_of_positive(rev - same_span_rev, same_span_rev).alias("yoy_pct"),
        pct_of_positive(rev, full_rev).alias("progress_pct"),
    )
    return summary if last_sale_day else summary.limit(0)


def previous_quarter(shop: Shop) -> DataFrame:
    """Summarize the quarter before the latest sale: one row per month, plus a total with customer mix and top agent."""
    orders = shop.reuse(
        shop.order_summaries(
            "order_ts", "order_month", "order_total", "customer_id", "campaign"
        )
    )
    last_sale_day = shop.last_sale_day(orders)
    quarter = Period.quarter_before(last_sale_day or shop.clock.day)
    months = [add_months(quarter.start.date(), offset) for offset in range(3)]

    monthly_rollup = (
        add_placeholder_rows(filter_by_periods(orders, quarter), "order_month", months)
        .groupBy("order_month")
        .agg(measures.rev(), measures.orders())
        .rollup("order_month")
        .agg(F.sum("rev").alias("rev"), F.sum("orders").alias("orders"))
    )
    mix = customer_mix(orders, quarter).select(
        "new_customers",
        "returning_customers",
        pct("new_customers", "customers").alias("new_pct"),
    )
    top_agent = (
        credit_agents(filter_by_periods(orders, quarter), shop.deductions, shop.rules)
        .groupBy("campaign")
        .agg(measures.exact_rev("agent_revenue"))
        .orderBy(desc("exact_rev"), "campaign")
        .limit(1)
        .select(
            col("campaign").alias("top_agent"),
            truncate_or_zero("exact_rev").alias("top_agent_rev"),
        )
    )
    summary = combine_summaries(monthly_rollup, mix, top_agent, keys=["order_month"])
    return summary if last_sale_day else summary.limit(0)
